"""Tests that garbage collection in Python workers skips objects from imported libraries.

Workers run hundreds of short boosting tasks and should not rescan those objects after each one.
"""

import subprocess
import sys
from pathlib import Path

WORKER_SCRIPT = """
import gc, weakref
from bookvalue.models import ensembles

class Cycle:
    def __init__(self):
        self.itself = self

loaded = len(gc.get_objects())
list(ensembles._totals({}, {}, {}, []))
later = Cycle()
list(ensembles._totals({}, {}, {}, []))
later = weakref.ref(later)
gc.collect()
print(loaded, len(gc.get_objects()), int(later() is None))
"""


def test_worker_gc_scans_only_objects_created_after_first_task():
    stdout = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=Path(__file__).parents[1]
    )
    tracked_before, tracked_after, cycle_was_collected = map(int, stdout.split())
    assert tracked_after < tracked_before / 100
    assert cycle_was_collected
