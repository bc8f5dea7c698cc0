"""Tests for reading, staging and exporting files on disk. All corrupted text is synthetic."""

import gzip
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mirrorhouse.functions.delimited import CHANGE_FILE, LOAD_FILE
from mirrorhouse.operators import lines
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources import export, files, stage
from mirrorhouse.sources.drops import FileDrop
from tests import models
from tests.awkward_campus import iso2022cn
from tests.support import to_multiset, get_executed_plan, settings

RAW_RECORDS_SCHEMA = "file_name string, record_id bigint, raw_text string"


def group_texts_by_file(records_df):
    texts = defaultdict(list)
    for file_name, _, text in sorted(records_df.collect()):
        texts[file_name].append(text)
    return texts


def build_raw_records(spark, texts_by_file):
    rows = [
        (name, record_id, text)
        for name, texts in texts_by_file.items()
        for record_id, text in enumerate(texts)
    ]
    return create_local_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), RAW_RECORDS_SCHEMA
    )


def pieces(folder):
    return sorted(folder.glob("part-*"))


def stage_and_read(spark, texts_by_file, path, dialect):
    record_count = stage.stage_files(
        build_raw_records(spark, texts_by_file), str(path), dialect
    )
    staged_df = stage.read_stage(spark, str(path), dialect)
    assert staged_df.count() == record_count
    return group_texts_by_file(staged_df)


def read_staged_chunks(folder):
    chunk_dirs = sorted(
        folder.glob("first_id=*"), key=lambda path: int(path.name.partition("=")[2])
    )
    return [
        gzip.decompress(part_file.read_bytes())
        for chunk_dir in chunk_dirs
        for part_file in pieces(chunk_dir)
    ]


def test_reads_records_across_split_boundaries(spark, tmp_path, either_reader):
    rng = random.Random(4)
    texts = {f"{n}.csv": "".join(rng.choices('aé\r,,"\n\n', k=1200)) for n in range(3)}
    texts["long.csv"] = '1,"' + "line\n" * 200 + '"\n\n2,b'
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        actual = group_texts_by_file(
            files.read_records(spark, str(tmp_path), LOAD_FILE)
        )
    assert actual == {name: models.records(text, ",") for name, text in texts.items()}


def test_gzip_file_is_read_by_line_when_uncompressed_size_exceeds_limit(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "copies.csv.gz").write_bytes(gzip.compress(b'1,"a\nb"\n' * 5000))
    for max_whole_file_bytes, uses_line_reader in (
        (files.WHOLE_PIECE_BYTES, False),
        (39_999, True),
    ):
        monkeypatch.setattr(files, "WHOLE_PIECE_BYTES", max_whole_file_bytes)
        records_df = files.read_records(spark, str(tmp_path), LOAD_FILE)
        assert ("Window" in get_executed_plan(records_df)) == uses_line_reader
        assert group_texts_by_file(records_df) == {"copies.csv": ['1,"a\nb"'] * 5000}


@pytest.mark.parametrize(
    "ending", ["", '"\nlast\n'], ids=["never closed", "closed far too late"]
)
def test_oversized_quoted_record_in_gzip_is_truncated_and_malformed(
    spark, tmp_path, monkeypatch, ending
):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(("first\n" + '"' + "line\n" * 1000 + ending).encode())
    )
    monkeypatch.setattr(files, "WHOLE_PIECE_BYTES", 0)
    monkeypatch.setattr(lines, "LINES_PER_BLOCK", 8)
    monkeypatch.setattr(lines, "LONGEST_RECORD_BYTES", 100)
    first, truncated, *rest = group_texts_by_file(
        files.read_records(spark, str(tmp_path), LOAD_FILE)
    )["a.csv"]
    assert (first, rest) == ("first", ending.split()[1:])
    assert len(truncated) < 150 and models.fields(truncated, ",") is None


def test_part_files_are_read_in_natural_sort_order(spark, tmp_path, either_reader):
    names = [
        "part-00000",
        "part-00001",
        "part-9",
        "part-10",
        "part-10-b",
        "part-20240901120000",
        "part-aa",
    ]
    (tmp_path / "A.csv").mkdir()
    for name in names:
        (tmp_path / "A.csv" / name).write_text(f"{name}\nend\n")
    expected = [record for name in names for record in (name, "end")]
    assert group_texts_by_file(files.read_records(spark, str(tmp_path), LOAD_FILE)) == {
        "A.csv": expected
    }


def test_file_drop_reads_plain_gzip_and_multipart_files_and_ignores_subfolders(
    spark, tmp_path
):
    folder = tmp_path / "a drop"
    contents = {
        "a b+%41.csv": b"plain\n",
        "B.csv.gz": gzip.compress(b"zipped\n"),
        "C.csv/part-00010-x-c000.txt": b"third\n",
        "C.csv/part-00002-x-c001.txt": b"second\n",
        "C.csv/part-00002-x-c000.txt": b"first\n",
        "archive/D.csv": b"old\n",
        "archive/E.csv/part-00000-x-c000.txt": b"old\n",
    }
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    file_drop = FileDrop(spark, f"{folder}/")
    expected = {
        "a b+%41.csv": ["plain"],
        "B.csv": ["zipped"],
        "C.csv": ["first", "second", "third"],
    }
    assert group_texts_by_file(file_drop.records(LOAD_FILE)) == expected
    assert {row.file_name for row in file_drop.files().collect()} == set(expected)


def test_staged_chunks_are_size_bounded_and_concatenate_to_decoded_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stage, "PIECE_ID_BITS", 5)
    monkeypatch.setattr(stage, "PIECE_BYTES", 200)
    texts = [f'{n}\t"中\n文"\t "x' for n in range(100)] + ['"closed" late', ""]
    assert stage_and_read(
        spark, {"T.csv": map(iso2022cn, texts)}, tmp_path / "s", CHANGE_FILE
    ) == {"T.csv": texts}
    chunks = read_staged_chunks(tmp_path / "s" / "file_name=T.csv")
    assert max(map(len, chunks)) < 220
    assert b"".join(chunks).decode() == "\n".join(texts) + "\n"


def test_staging_preserves_text_and_boundaries_of_malformed_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stage, "PIECE_BYTES", 300)
    texts = [
        files.BYTE_ORDER_MARK + "a",
        '1,"öpen',
        '2,5"',
        "bare\nbreak",
        "\x0eQQ==",
        '"' + "long" * 99,
        "3,fine",
        "",
    ]
    assert stage_and_read(
        spark, {"f": texts, "g": ["x"]}, tmp_path / "s", LOAD_FILE
    ) == {"f": texts, "g": ["x"]}
    content = b"".join(read_staged_chunks(tmp_path / "s" / "file_name=f"))
    assert content.decode() == "\n".join(texts) + "\n"
    stats_df = stage.get_staged_file_stats(spark, str(tmp_path / "s"), LOAD_FILE)
    assert to_multiset(stats_df) == to_multiset(
        [("f", 8, len(content), 2), ("g", 1, 2, 0)]
    )


def test_restaging_removes_stale_files(spark, tmp_path):
    for texts_by_file in ({"a": ['"1', "2"], "b": ["3"]}, {"a": ["4"]}, {}):
        assert (
            stage_and_read(spark, texts_by_file, tmp_path / "s", LOAD_FILE)
            == texts_by_file
        )


def test_export_overwrites_only_its_own_table_and_reports_actual_size(spark, tmp_path):
    df = create_local_dataframe(
        spark, [(1, "é\n"), (2, None), (3, "")], "k int, v string"
    )
    export.export_tables(spark, {"A": df.union(df), "B": df}, str(tmp_path))
    report_df = export.export_tables(
        spark, {"A": df, "EMPTY": df.filter("k > 3")}, str(tmp_path)
    )
    size_bytes = sum(
        part_file.stat().st_size for part_file in pieces(tmp_path / "A.csv")
    )
    assert to_multiset(report_df) == to_multiset(
        [("A", 3, size_bytes), ("EMPTY", 0, 0)]
    )
    for name in "AB":
        assert group_texts_by_file(export.read_export(spark, name, str(tmp_path))) == {
            f"{name}.csv": ['1,"é\n"', '2,""', '3,""']
        }


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export.export_csv(spark.range(2), "A", str(tmp_path))
    with pytest.raises(Exception, match="source went away"):
        export.export_csv(
            spark.range(9).filter(F.raise_error("source went away").isNull()),
            "A",
            str(tmp_path),
        )
    assert group_texts_by_file(export.read_export(spark, "A", str(tmp_path))) == {
        "A.csv": ["0", "1"]
    }
