"""The stages of the corpus pipeline on a few rows."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark):
    words = "the of and that with from this which have were been their".split()
    clean = [" ".join(words[(i * j + j) % 12] + str(i) for j in range(60)) for i in range(5)]
    shared = "a line of many words that two documents share, long enough that nobody would take it for a stock phrase which stands in both of them by chance"
    texts = [*clean, clean[0], None, "123", f"{clean[1][:150]} x y z\n{shared}", f"{shared}\nAnd an end"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    columns, frame = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, "")
        assert frame.columns == columns
    left = {r.doc_id: r for r in frame.collect()}
    assert set(left) == {0, 1, 2, 3, 4, 8, 9}
    assert all(left[i].text == clean[i] for i in range(5))
    assert (left[9].text, left[9].n_chars) == ("And an end", 10)
    packed = corpus_pipeline.STAGES[-1][1](spark, frame, "").collect()
    assert {r.doc_id for r in packed} == set(left)


def test_a_column_named_like_the_spans_is_kept(spark):
    docs = spark.createDataFrame([(1, "some text", "mine", 9)], "doc_id long, text string, removed string, n_chars int")
    assert [tuple(r) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()] == [(1, "some text", "mine", 9)]
