"""What a run stores for itself goes when the application ends."""

import os
import subprocess
import sys
from pathlib import Path

from landed import data_dir

PREVIEW = """
import sys
from labsheet import catalog
from labsheet.session import build_session
spark = build_session("local[4]", extra={"spark.checkpoint.dir": sys.argv[1]})
print("previewed", catalog.preview_outcomes(spark, sys.argv[2]).count())
spark.stop()
"""


def test_preview_leaves_no_files(tmp_path):
    root = str(Path(__file__).resolve().parents[1])
    path = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")]).rstrip(os.pathsep)
    done = subprocess.run([sys.executable, "-c", PREVIEW, str(tmp_path), data_dir("sf0.001")], capture_output=True, text=True,
                          env={**os.environ, "PYTHONPATH": path}, timeout=300)
    assert "previewed " in done.stdout, done.stderr[-2000:]
    assert [p for p in tmp_path.rglob("*") if p.is_file()] == []
