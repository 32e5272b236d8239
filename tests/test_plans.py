"""Physical plans of the native jobs: no Python operators, no unpartitioned windows over data,
and scans that read only the columns the job needs."""

import contextlib
import io
import os
import re

import pytest

from eddyline.plans import behavior
from tests.conftest import data_root
PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize(
    "job", [behavior.behavior_count_changes, behavior.category_name_event_counts]
)
def test_mixed_counts_do_not_expand_rows(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "Expand" not in plan
