"""Filters keep the columns of their input, also those named like columns that the filters add."""

from pyspark.sql import functions as F

from sellthrough.llm import contamination, quality, simhash


def test_filters_keep_clashing_columns(spark):
    words = "one two three four five six seven eight nine ten".split()
    texts = [" ".join(words[i % 10:] + [str(i)] + words[:i % 10]) for i in range(40)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, mark long")
    for name in ("_kept", "_text", "_copy", "_found", "stat_words", "class"):
        docs = docs.withColumn(name, F.concat(F.lit("own "), "mark"))
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, label int")
    benchmark = spark.createDataFrame([(1, "a passage that stands in none of the texts at all")], "item_id long, text string")
    for kept in (quality.keep_good(docs, labels), simhash.keep_one_of_each(docs), contamination.without_contaminated(docs, benchmark)):
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r["_kept"] == r["stat_words"] == r["_found"] == f"own {r['doc_id']}" for r in rows)
