from __future__ import annotations

import os

import pytest

from tastevote.llm.queries import default_tokenizer_file

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return default_tokenizer_file()


@pytest.fixture
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def no_broadcasts(set_conf):
    """Disable broadcast joins so that lookups use salted joins, as they do at scale."""
    set_conf("spark.tastevote.maxBroadcastRows", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
