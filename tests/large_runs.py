"""Runs jobs that take minutes on the large portfolio as CLI subprocesses, concurrently with the other tests."""

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd

import lendlens

SUBMIT_ARGUMENTS = "--master local[5] --driver-memory 6g --conf spark.sql.shuffle.partitions=5 pyspark-shell"


class LargeJobRunner:
    """Runs the named jobs sequentially in the background. Accessing a job's result blocks until it finishes."""

    def __init__(self, names, data_dir: str, out: Path):
        self._data_dir = data_dir
        self._out = out
        self._processes = []
        self._queue = ThreadPoolExecutor(1)
        self._results = {name: self._queue.submit(self._run, name) for name in names}

    def _run(self, name: str) -> pd.DataFrame:
        process = subprocess.Popen(
            [
                sys.executable,
                "-m",
                "lendlens",
                "run",
                name,
                self._data_dir,
                "--out",
                self._out / name,
            ],
            cwd=Path(lendlens.__file__).parents[1],
            env=os.environ | {"PYSPARK_SUBMIT_ARGS": SUBMIT_ARGUMENTS},
            stdout=subprocess.DEVNULL,
            stderr=subprocess.PIPE,
            text=True,
        )
        self._processes.append(process)
        _, stderr = process.communicate()
        assert process.returncode == 0, stderr[-5_000:]
        return pd.read_parquet(next((self._out / name / "result").iterdir()))

    def __getitem__(self, name: str) -> pd.DataFrame:
        return self._results[name].result()

    def close(self) -> None:
        self._queue.shutdown(wait=False, cancel_futures=True)
        for process in self._processes:
            process.terminate()
