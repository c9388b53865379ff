"""The five stages of corpus preparation, on documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, copy string, repeats int, "
          "kept string, hash string, doc string")


def prose(seed: int, n: int = 12) -> str:
    """Sentences of random words, made up for the test."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdefghijklmnoprstuvw") for _ in range(pick.randint(3, 9)))
    return "\n".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(n))


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "c", 7, "k", "h", "d") for i, t, s in rows], SCHEMA)


def test_near_duplicates_are_judged_row_by_row(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(1, a, "x"), (2, a, "x"), (2, b, "x"), (3, b, "x"), (None, c, "x"), (None, c, "x"), (None, prose(4), None), (5, None, "x")]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "")
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(1, a), (2, b), (0, c), (0, prose(4)), (5, "")])


def test_the_mix_chooses_among_documents_without_an_id(spark):
    docs = table(spark, [(None, prose(i, 2), "abc"[i % 3]) for i in range(300)])
    taken = corpus_pipeline.mix_sources(spark, docs, "")
    rows = {r.source: r["count"] for r in taken.groupBy("source").count().collect()}
    assert taken.columns == docs.columns and {r.copy for r in taken.collect()} == {"c"}
    # Weights 5, 2 and 1 of 300 documents of equal size.
    assert all(abs(rows[s] - want) <= 1 for s, want in {"a": 187.5, "b": 75, "c": 37.5}.items())


@pytest.mark.parametrize("number", range(4))
def test_stages_take_empty_tables_and_keep_all_columns(spark, number):
    docs = table(spark, [])
    out = corpus_pipeline.STAGES[number][1](spark, docs, "")
    assert out.columns == docs.columns and out.count() == 0


def test_all_stages(spark, tmp_path):
    secret = prose(5) + "\nWrite to jane.roe@mail.org today."
    rows = [(i, prose(i + 10), "x") for i in range(20)] + [(90, prose(10), "x"), (91, secret, "x"), (92, "Menu | Home | News", "x"), (93, None, None)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == set(range(20)) | {91}
    assert all(out[i].text == prose(i + 10) and out[i].kept == "k" and out[i].n_tokens > 0 for i in range(20))
    assert "jane.roe" not in out[91].text and out[91].text.startswith(prose(5)) and out[91].n_chars == len(out[91].text)
