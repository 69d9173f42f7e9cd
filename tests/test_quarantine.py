"""Malformed lines of made-up CSV files are set aside; the others are loaded."""

from __future__ import annotations

import pytest

from opskpi.sources.quarantine import load_with_quarantine


def test_lines_with_missing_or_surplus_cells(spark, tmp_path):
    files = {
        "source_file=a%2B1%2Fx.csv": 'ingest_seq,name,note\n1,"a,\n""b""",\n2,short\n3, c ,d\n4,"e\nf",,"",g\n',
        "other": "name,ingest_seq\nonly\nlast,6",
    }
    for folder, text in files.items():
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "part.csv").write_text(text)
    good, bad = load_with_quarantine(spark, f"{tmp_path}/in", f"{tmp_path}/out", landed_lines=6)
    rows = {r.ingest_seq: (r.name, r.note) for r in good.collect()}
    assert rows == {"1": ('a,\n"b"', None), "3": (" c ", "d"), "6": ("last", None)}
    found = {r.ingest_seq: (r.reason, r.cell_count, r.cells) for r in bad.collect()}
    assert found == {
        2: ("too_few_cells", 2, ["2", "short"]),
        4: ("too_many_cells", 5, ["4", "e\nf", None, None, "g"]),
        None: ("too_few_cells", 1, ["only"]),
    }
    assert {r.source_file for r in bad.where("ingest_seq = 2").collect()} == {"a+1/x.csv"}
    with pytest.raises(ValueError):
        load_with_quarantine(spark, f"{tmp_path}/in", f"{tmp_path}/again", landed_lines=7)


def test_files_with_headers_only_give_empty_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("ingest_seq,name\n")
    good, bad = load_with_quarantine(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert good.count() == bad.count() == 0 and good.columns == ["ingest_seq", "name", "source_file"]
