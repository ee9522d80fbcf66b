"""Text search: expected lines by hand, and by reading every line."""

from __future__ import annotations

import unicodedata

from log_tables import make_tables, write_tables
from logsift.plans import search
from logsift.sources import tables
from logsift.sources.collection import collection_lines

# Lines made up for the test.
TEXTS = [
    "TIMEOUT: no lock",
    "lock,timeout=5",
    "timeout of locked row",
    "École fermée",
    "école fermée",
    "処理が完了しました。",
    "処理が完了しましたか",
    "",
]


def found(df):
    rows = [(r.search, r.line_id) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return sorted(rows)


def test_lines_hold_every_word(spark, scratch):
    lines, files = make_tables(spark, TEXTS)
    folder = write_tables(spark, scratch, lines.union(lines), files)
    searches = ["lock timeout timeout", "École", "処理が完了しました", "LOCKED", "lock timeout timeout", " -- ", "absent", "5"]
    want = [("5", 2), ("LOCKED", 3), ("lock timeout timeout", 1), ("lock timeout timeout", 2), ("École", 4), ("処理が完了しました", 6)]
    assert found(search.log_text_search(spark, folder, searches)) == want
    assert found(search.log_text_search(spark, folder, [])) == found(search.log_text_search(spark, folder, ["?"])) == []


def test_new_files_are_added_and_hidden_ones_left_out(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "CHUNK_LINES", 2)
    index = f"{scratch}/index"
    lines, files = make_tables(spark, [(1, 1, "one lock"), (2, 2, "lock"), (3, 3, "lock")])
    hidden = files.selectExpr("file_id", "if(file_id = 2, '/srv/.app.log', path) path", *files.columns[2:])
    first = write_tables(spark, f"{scratch}/a", lines.where("file_id < 3"), hidden)
    assert found(search.log_text_search(spark, first, ["lock"], index)) == [("lock", 1)]
    assert not search.update_text_index(spark, first, index)
    later = write_tables(spark, f"{scratch}/b", lines, hidden)
    assert search.update_text_index(spark, later, index)
    parts = spark.read.parquet(f"{index}/words")
    assert {(r.part, r.file_id) for r in parts.collect()} == {(r.part, r.file_id) for r in spark.read.parquet(f"{index}/files").collect()}
    assert parts.select("part").distinct().count() == 2
    assert found(search.log_text_search(spark, later, ["lock"], index)) == [("lock", 1), ("lock", 3)]


def test_only_chunks_with_all_words_are_opened(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "CHUNK_LINES", 2)
    lines, files = make_tables(spark, ["x", "lock", "timeout", "lock timeout", "lock", "timeout"])
    folder = write_tables(spark, scratch, lines, files)
    search.update_text_index(spark, folder, f"{scratch}/index")
    opened = search.chunks_holding(spark, f"{scratch}/index", [["lock", "timeout"], ["x"]])
    assert sorted(r.chunk for r in opened.collect()) == [0, 1, 2]  # lines 1; 2 and 3; 4 and 5


def test_search_equals_reading_every_line(spark, sf_small):
    searches = ["timeout lock", "Connection refused", "処理が完了しました", "error", "ms 7", "user"]

    def words(text):
        text = "".join(c.lower() if c.isascii() else c for c in text)
        return set("".join(c if unicodedata.category(c)[0] in "LN" else " " for c in text).split())

    lines = collection_lines(tables.log_lines(spark, sf_small), tables.log_files(spark, sf_small)).collect()
    want = sorted((s, r.line_id) for s in searches for r in lines if words(s) <= words(r.value))
    assert want and found(search.log_text_search(spark, sf_small, searches)) == want
