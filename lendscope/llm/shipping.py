"""Makes this library importable in Python workers that don't have it installed."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]


def ship_library(spark: SparkSession) -> None:
    """Hand the package's modules to the session's Python workers, once for each context."""
    context = spark.sparkContext
    name = f"{PACKAGE.name}-modules.zip"
    if any(path.endswith(name) for path in context.listFiles):
        return
    archive = Path(tempfile.mkdtemp(prefix=f"{PACKAGE.name}-")) / name
    with zipfile.ZipFile(archive, "w") as modules:
        for source in sorted(PACKAGE.rglob("*.py")):
            modules.write(source, source.relative_to(PACKAGE.parent))
    context.addPyFile(str(archive))
