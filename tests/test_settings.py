"""Tests for session config defaults that the library applies for the duration of one job."""

import pytest

from tabfit.core.settings import default_settings

USER_SET_CONFIG_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
UNSET_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_defaults_preserve_user_config_and_are_unset_after_failure(spark, configure):
    configure(USER_SET_CONFIG_KEY, "7")
    with pytest.raises(RuntimeError), default_settings(
        spark, {USER_SET_CONFIG_KEY: "8", UNSET_CONFIG_KEY: "4096"}
    ):
        assert (
            spark.conf.get(USER_SET_CONFIG_KEY),
            spark.conf.get(UNSET_CONFIG_KEY),
        ) == ("7", "4096")
        raise RuntimeError
    assert (
        spark.conf.get(USER_SET_CONFIG_KEY),
        spark.conf.get(UNSET_CONFIG_KEY, None),
    ) == ("7", None)
