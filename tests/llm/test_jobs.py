"""Test the command-line interface for the corpus operators."""

import pytest
from pyspark.errors import AnalysisException

from patronage.llm.__main__ import JOBS, main
from tests.comparing import values
from tests.llm.corpora import documents


def test_job_writes_output_preserves_cache_and_rejects_overwrite(spark, tmp_path):
    documents(spark, ["one two", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = str(tmp_path / "counts")
    cache_dir = tmp_path / "cache"
    argv = ["token_counts", str(tmp_path), output_dir, "--cache", str(cache_dir)]
    main(argv)
    cache_files = sorted(cache_dir.rglob("*.parquet"))
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert values(spark.read.parquet(output_dir), "doc_id", "n_tokens") == [
        (0, 2),
        (1, 0),
    ]
    assert cache_files and sorted(cache_dir.rglob("*.parquet")) == cache_files


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
