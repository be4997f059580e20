"""Copies of the test tables that a test may change."""

import os
import shutil


def copy_tables(source: str, folder: str) -> None:
    """Copy a folder of tables; the copy can be written to even if the original can't."""
    shutil.copytree(os.path.realpath(source), folder)
    for path, _, _ in os.walk(folder):
        os.chmod(path, 0o755)
