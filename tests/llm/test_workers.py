"""Tests that the application ships the library to Python workers that do not have it installed."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import ordermill

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from ordermill.llm.bpe import Vocabulary, encode_documents
from ordermill.session import build_session

docs = build_session("local[1]").sql("SELECT 1 AS doc_id, 'two words' AS text")
print(encode_documents(docs, Vocabulary(), decode=True).first().decoded)
"""


def test_operator_runs_without_library_installed_on_workers(tmp_path):
    command = [sys.executable, "-c", SCRIPT, str(Path(ordermill.__file__).parents[1])]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command, cwd=tmp_path, env=environment, capture_output=True, timeout=300
    )
    assert b"two words" in result.stdout, result.stderr.decode()[-2000:]
