"""The stages one after another over made-up documents."""

import corpus_pipeline


def test_each_stage_takes_effect(spark):
    fresh = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    passage = fresh("shared", 60)
    rows = [(1, fresh("a", 100)), (2, fresh("a", 100)), (3, fresh("a", 99) + " end"), (4, "too short"), (5, "again and " * 40),
            (6, f"{fresh('b', 40)} {passage}"), (7, f"{passage}\n{fresh('c', 40)}"), (8, fresh("d", 30) + "\nana@mail.example now"), (9, None), (10, passage)]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, apply(spark, docs, "").cache()
        assert docs.columns == before
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == {1, 2, 3, 6, 7, 8, 10}
    assert set(kept[1]) == {1, 6, 7, 8, 10}
    assert set(kept[2]) == {1, 6, 7, 8}
    assert kept[2][7] == fresh("c", 40) and kept[2][8] == dict(rows)[8]
    assert kept[3][8].endswith("\n<email> now")
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in pieces.collect()} == {1, 6, 7, 8}


def test_any_columns_and_rows_pass(spark):
    """Made-up columns named like the stages' own, repeated rows, missing ids and an empty table."""
    text = " ".join(f"w{i}" for i in range(80))
    names = ["n_words", "n_removed", "kept_text", "own", "host", "component", "doc", "tag", "spans"]
    rows = [(i, t, "en", None, 1, *[f"{n}-{i}" for n in names]) for i, t in [(1, text), (1, text), (None, text.replace("w", "Y")), (None, text.replace("w", "v")), (5, text.replace("w", "u"))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names))
    for start in (docs, docs.limit(0)):
        kept = start
        for _, apply in corpus_pipeline.STAGES[:-1]:
            kept = apply(spark, kept, "")
            assert kept.columns == docs.columns
        found = kept.collect()
        assert all(tuple(r)[5:] == tuple(f"{n}-{r.doc_id}" for n in names) for r in found)
        assert {r.doc_id for r in found} == ({1, None, 5} if start is docs else set())
        pieces = corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()
        whole = [p.doc_tokens for p in pieces if p.start == 0]  # a document may be cut into several pieces
        assert len(whole) == len(found) and sum(p.length for p in pieces) == sum(whole)


def test_whole_run(spark, small):
    assert corpus_pipeline.run(spark, small).count() > 50
