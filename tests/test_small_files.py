"""Tests for listing and reading many small files on executors. File names and contents are synthetic."""

from unittest.mock import patch

from pyspark.sql import DataFrameReader

from closebook.sources import small_files
from closebook.sources.files import FileSelection
from closebook.sources.imports import import_responses
from closebook.sources.inputs import Inputs
from closebook.sources.small_files import SmallFileReader
from tests.comparing import to_sorted_tuples


def write_text_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_imports_responses_without_listing_files_on_driver(spark, tmp_path):
    for i in range(20):
        write_text_file(
            tmp_path / f"prices/run_date=2024-01-15/symbol=S{i}/{i}.json", f"[{i}"
        )
    with patch.object(
        DataFrameReader, "load", side_effect=AssertionError("listed centrally")
    ):
        import_responses(spark, str(tmp_path), str(tmp_path / "inputs"), "by-hand")
    stored_df = Inputs(spark, str(tmp_path / "inputs")).price_payloads
    assert to_sorted_tuples(stored_df, "payload_id", "body") == [
        (i, f"[{i}") for i in range(20)
    ]


def test_distributed_listing_matches_spark_file_source(spark, tmp_path):
    root = tmp_path / "a röot"
    expected_files = [
        "top.json",
        "a/M&M+ 5%/1;x=%20.json",
        "a/é #?[^/b/c/2.json",
        "_k=v/3.json",
    ]
    for name in [*expected_files, "_temporary/4.json", "a/.5.json", "a/6.txt"]:
        write_text_file(root / name, name)
    write_text_file(root / "empty.json", "")

    def read_files():
        reader = SmallFileReader(spark, str(root), ".json")
        return to_sorted_tuples(reader.contents(FileSelection(reader.listing())))

    distributed_rows = read_files()
    assert sorted(row[-1].decode() for row in distributed_rows) == sorted(
        expected_files
    )
    with patch.object(small_files, "_arrow_folder", return_value=None):
        assert read_files() == distributed_rows
