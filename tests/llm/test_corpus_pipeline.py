"""The stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline


def test_later_copies_go_whole(spark):
    text = "A title\n\nThe first paragraph holds more than a few words.\n\t\nAll rights reserved."
    rows = [(1, text), (2, text), (3, text + "\nNew here"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: text, 3: "\n\t\nNew here", 4: "", 5: None}
