"""Run one named job over a folder of tables.

    python -m lendscope <job> <base_dir> [--set NAME=VALUE ...] [--show N] [--out PATH] [--master URL]

``--set`` gives an argument of the job, such as ``states=VA,MD``, ``top=5``,
``column=county_name``, ``fmt=csv`` or ``root=/shared/register``. Without ``--out`` the
first N rows are printed; with it the result is written as Parquet to PATH.
``python -m lendscope --list`` names every job with its arguments.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from lendscope.catalog import JOBS


def job_arguments(job: Callable) -> dict[str, object]:
    """The arguments a job takes besides the session and the folder, with their defaults."""
    return {name: p.default for name, p in list(inspect.signature(job).parameters.items())[2:]}


def parse_settings(job: Callable, settings: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` texts as arguments of ``job``, of the same kind as their defaults."""
    defaults, given = job_arguments(job), {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        if not equals or name not in defaults:
            raise ValueError(f"{setting!r} is not NAME=VALUE with one of: {', '.join(defaults) or 'no arguments'}")
        if isinstance(defaults[name], (tuple, list)):
            kind = type(defaults[name][0]) if defaults[name] else str
            given[name] = [kind(piece.strip()) for piece in value.split(",")]
        else:
            given[name] = int(value) if isinstance(defaults[name], int) else value
    return given


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lendscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("base_dir", nargs="?", help="folder with the input tables")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                        help="an argument of the job; may be repeated")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(name, *job_arguments(JOBS[name]))
        return 0
    if args.job not in JOBS or not args.base_dir:
        parser.error("give a job name from --list and a base folder")
    try:
        settings = parse_settings(JOBS[args.job], args.settings)
    except ValueError as error:
        parser.error(str(error))
    from lendscope.session import build_session
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.base_dir, **settings)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
