"""Tests for the context manager that temporarily overrides Spark configuration."""

from contextlib import suppress

import pytest

from docfacts.session import configured


@pytest.mark.parametrize("fails", [False, True])
def test_restores_set_and_unset_config_keys_on_exit(spark, fails):
    session = spark.newSession()
    session.conf.set("spark.docfacts.example.empty", "")
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
        "spark.docfacts.example.empty": "filled",
        "spark.docfacts.example.without_default": "on",
    }
    original_conf = session.conf.getAll
    with suppress(OSError), configured(session, overrides):
        assert session.conf.getAll == original_conf | overrides
        if fails:
            raise OSError
    assert session.conf.getAll == original_conf
