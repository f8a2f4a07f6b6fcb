"""Tests for the corpus CLI. The URLs are synthetic."""

from __future__ import annotations

from gatecast.llm.cli import main
from tests.llm.corpus import make_dataframe
from tests.support import assert_same_rows


def test_job_reads_input_paths_from_options_and_saves_result(spark, tmp_path):
    hosts = {"casino": "block", "library": "allow"}
    labelled = [
        (f"https://{host}.test/{page}", verdict)
        for host, verdict in hosts.items()
        for page in range(10)
    ]
    labelled_path = str(tmp_path / "labelled")
    result_path = str(tmp_path / "result")
    make_dataframe(spark, labelled, "url string, verdict string").write.parquet(
        labelled_path
    )
    pages = [(1, "https://casino.test/new"), (2, "https://library.test/new")]
    make_dataframe(spark, pages, "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet")
    )

    main(
        [
            "url_verdicts",
            "--data-dir",
            str(tmp_path),
            "--labelled-path",
            labelled_path,
            "--save",
            result_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(result_path).select("page_id", "verdict"),
        [(1, "block"), (2, "allow")],
    )
