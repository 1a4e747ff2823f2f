"""Test helpers for building input tables and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
