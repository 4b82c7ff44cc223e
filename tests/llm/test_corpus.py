"""Tests for corpus sampling, using synthetic documents."""

from __future__ import annotations

import pytest

from tests.frames import create_df
from tests.llm.corpora import generate_text
from vagalake.llm.corpus import sample_texts


def test_sample_size_is_unaffected_by_null_ids_and_duplicates(spark):
    rows = [(None, generate_text(seed, 5)) for seed in range(2000)] * 3
    sample = [
        row.text
        for row in sample_texts(
            create_df(spark, rows, "doc_id long, text string"), "test", 0.1
        ).collect()
    ]
    assert len(sample) == len(set(sample)) == pytest.approx(200, abs=45)
