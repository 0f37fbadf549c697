"""The corpus pipeline from documents to packed sequences, on made-up texts."""

from corpus_pipeline import run
from test_classifiers import LABELS, made_up


def test_pipeline_keeps_one_copy_of_good_clean_documents(spark, tmp_path):
    texts, labels = made_up()
    wanted = {key for key, good, toxic, _ in labels if good and not toxic}
    first = min(wanted)
    text = texts[first][1]
    # An exact copy, and one that differs in white space only; then odd rows.
    added = [(1000, text, "x"), (1002, text + " ", "x"), (-1, None, "x"), (-2, "", None), (-3, "12 !", "x")]
    (spark.createDataFrame([*texts, *added], "doc_id long, text string, score string")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    pieces = run(spark, str(tmp_path)).toPandas()
    kept = set(pieces.doc_id)
    assert 1000 in kept and not kept & {first, 1002}
    usual = {key for key in kept if 0 <= key < 1000}
    assert len(usual - wanted) <= 0.02 * len(texts) and len(wanted - usual) <= 0.05 * len(wanted)
    whole = pieces.groupby("doc_id").agg(cut=("length", "sum"), tokens=("doc_tokens", "first"))
    assert (whole.cut == whole.tokens).all()
