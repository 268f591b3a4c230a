"""Tests for the corpus jobs' command-line interface."""

import pytest

from starmart.errors import LocationError
from starmart.llm.__main__ import main


def test_job_writes_result_and_rejects_output_inside_corpus(
    spark, corpus, texts, tmp_path
):
    main(["piece_round_trip", corpus, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(texts)
    with pytest.raises(LocationError):
        main(["piece_round_trip", corpus, f"{corpus}/result"])
