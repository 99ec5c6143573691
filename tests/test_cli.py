"""The command-line entry point reports per object and fails the process when an object failed."""

import json
import os
import subprocess
import sys
import tempfile


def test_land_exit_status(small_root):
    work = tempfile.mkdtemp(prefix="cli-test-")
    blocker = os.path.join(work, "not-a-folder")
    with open(blocker, "w") as fh:
        fh.write("a file where the lake folder should be")
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    ok = subprocess.run([sys.executable, "-m", "shoplake.cli", "land", "--exports", small_root,
                         "--lake", os.path.join(work, "lake")],
                        capture_output=True, text=True, env=env, timeout=600)
    assert ok.returncode == 0, ok.stderr[-2000:]
    statuses = [json.loads(line) for line in ok.stdout.splitlines() if line.startswith("{")]
    assert {s["status"] for s in statuses} == {"ok"} and len(statuses) == 5
    bad = subprocess.run([sys.executable, "-m", "shoplake.cli", "land", "--exports", small_root,
                          "--lake", blocker], capture_output=True, text=True, env=env, timeout=600)
    assert bad.returncode == 1
    assert {json.loads(line)["status"] for line in bad.stdout.splitlines() if line.startswith("{")} == {"failed"}
