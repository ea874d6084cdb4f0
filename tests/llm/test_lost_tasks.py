"""Test retries by failing every file-writing task on its first attempt. All captures and texts are synthetic."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.llm.corpus import collect_multiset, generate_random_text, table
from voltframe.llm.archives import arc, conversion
from voltframe.llm.archives.warc import read_warc
from voltframe.llm.queries import store_tokens
from voltframe.llm.tokens import store
from voltframe.task_files import create_whole

CAPTURES_SCHEMA = (
    "url string, ip string, date string, content_type string, block binary"
)


def inject_task_failures(
    monkeypatch, with_file_complete: bool, attempts: int = 1
) -> None:
    @contextmanager
    def create_and_fail(uri: str):
        should_fail = TaskContext.get().attemptNumber() < attempts
        with create_whole(uri) as stream:
            yield stream
            if should_fail and not with_file_complete:
                raise ConnectionError
        if should_fail:
            raise ConnectionError

    for module in (arc, conversion, store):
        monkeypatch.setattr(module, "create_whole", create_and_fail)


def has_temp_files(directory: Path) -> bool:
    return any(directory.rglob(".*.draft"))


@pytest.mark.parametrize("with_file_complete", [False, True])
def test_archives_contain_each_capture_exactly_once_after_retries(
    spark, tmp_path, monkeypatch, with_file_complete
):
    blocks = [generate_random_text(i % 9, 40).encode() for i in range(30)]
    rows = [
        (f"http://a.example/{i}", None, f"2001010100{i:02}00", None, block)
        for i, block in enumerate(blocks)
    ]
    inject_task_failures(monkeypatch, with_file_complete)
    assert arc.write_arc(
        table(spark, rows, CAPTURES_SCHEMA), f"{tmp_path}/arc", file_bytes=2000
    ) == len(rows)
    conversion.convert_arc_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")

    records_df = read_warc(spark, f"{tmp_path}/warc").where("record_type <> 'warcinfo'")
    expected = {
        (row[0], "resource" if i < 9 else "revisit"): 1 for i, row in enumerate(rows)
    }
    assert collect_multiset(records_df, "url", "record_type") == expected
    assert (
        has_temp_files(tmp_path / "arc")
        == has_temp_files(tmp_path / "warc")
        == (not with_file_complete)
    )


@pytest.mark.parametrize("with_file_complete", [False, True])
def test_shards_match_failure_free_run_after_retries(
    spark, tmp_path, monkeypatch, with_file_complete
):
    docs = table(spark, [(i, generate_random_text(i, 30)) for i in range(40)])
    expected = collect_multiset(store_tokens(docs, f"{tmp_path}/undisturbed"))
    inject_task_failures(monkeypatch, with_file_complete)
    assert collect_multiset(store_tokens(docs, f"{tmp_path}/shards")) == expected
    assert has_temp_files(tmp_path / "shards") == (not with_file_complete)


def test_failed_job_can_be_rerun_with_same_output_dir(spark, tmp_path, monkeypatch):
    docs = table(spark, [(i, generate_random_text(i, 30)) for i in range(40)])
    arc.write_arc(
        table(
            spark,
            [("http://a.example/", None, "20010101", None, b"page")],
            CAPTURES_SCHEMA,
        ),
        f"{tmp_path}/arc",
    )
    jobs = {
        lambda: store_tokens(docs, f"{tmp_path}/shards"): 40,
        lambda: conversion.convert_arc_to_warc(
            spark, f"{tmp_path}/arc", f"{tmp_path}/warc"
        ): 1,
    }
    for job, expected_count in jobs.items():
        with monkeypatch.context() as patch, pytest.raises(PySparkException):
            inject_task_failures(patch, with_file_complete=True, attempts=9)
            job()
        assert job().count() == expected_count
    with pytest.raises(FileExistsError):
        conversion.convert_arc_to_warc(spark, f"{tmp_path}/shards", f"{tmp_path}/warc")
