"""Test data and independent, unoptimised reference implementations of the library's computations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
