"""The shared folder comes from the session's spark.checkpoint.dir when it is set."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap


def test_shared_root_uses_the_configured_checkpoint_dir(tmp_path):
    folder = str(tmp_path / "shared")
    script = textwrap.dedent(f"""
        from barlake.session import build_session, run_folder, shared_root
        spark = build_session(master="local[1]", extra={{"spark.checkpoint.dir": {folder!r}}})
        print(shared_root(spark))
        print(run_folder(spark, "job"))
        spark.stop()
    """)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, env=env,
                         timeout=300, check=True).stdout.split()
    assert out[-2] == folder
    assert out[-1].startswith(folder + "/barlake/job/")
