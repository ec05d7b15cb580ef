"""Track completed stages so an interrupted job can resume."""

import json
import logging
from collections.abc import Callable
from typing import Any

from tillcast.sources.folders import Folder

log = logging.getLogger(__name__)


class StageTracker:
    """Track the completed stages for one output folder.

    A stage is recorded only after all its writes have returned, so partial output is never treated as complete.
    ``inputs`` is a JSON-serializable description of everything the outputs depend on. If it differs from the previous
    run's, tracking is reset and every stage runs again.
    """

    def __init__(self, out: Folder, inputs: Any):
        runs_folder = out / "_stages"
        run_no = runs_folder.count_published()
        if not run_no or (runs_folder / f"{run_no}.json").read_json() != json.loads(
            json.dumps(inputs)
        ):
            run_no += 1
            (runs_folder / f"{run_no}.json").publish_json(inputs)
        self._records = runs_folder / str(run_no)

    def is_finished(self, stage: str) -> bool:
        return self._record(stage).exists()

    def result(self, stage: str) -> Any:
        """Return the recorded result of a completed stage."""
        return self._record(stage).read_json()

    def finish(self, stage: str, result: Any) -> None:
        """Mark a stage as complete with a small JSON result. Its outputs must already be fully written."""
        self._record(stage).publish_json(result)

    def run(self, stage: str, action: Callable[[], Any]) -> Any:
        """Run ``action`` and record its result, unless the stage is already complete. Returns the recorded result."""
        if self.is_finished(stage):
            log.info("skipping finished stage %s", stage)
        else:
            self.finish(stage, action())
        return self.result(stage)

    def _record(self, stage: str) -> Folder:
        return self._records / f"{stage}.json"
