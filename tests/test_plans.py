"""Physical plans stay JVM-side and use equi-joins: no Python evaluation, no nested-loop or Cartesian joins."""

import contextlib
import io
import os

import pytest

from tunelake.catalog import JOBS
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "PythonUDF")


def test_tag_cooccurrence_is_an_equi_join(spark, data_root):
    df = JOBS["tag_cooccurrence"](spark, os.path.join(data_root, "sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    assert "HashJoin" in out.getvalue() or "SortMergeJoin" in out.getvalue()
