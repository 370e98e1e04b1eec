"""Lines and text files for tests."""

from __future__ import annotations

import os


def lines_df(spark, lines, file_name="f.csv"):
    """A DataFrame of lines as one file: file_name, line_no, line."""
    rows = [(file_name, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def write_files(root, files):
    """Write {relative_name: text} under root."""
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    return root


def read_text_folder(path):
    """All lines of a written text folder, part files in name order."""
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith(("_", ".")):
            continue
        with open(os.path.join(path, name), encoding="utf-8", newline="") as handle:
            text = handle.read()
        lines.extend(text.split("\n")[:-1] if text else [])
    return lines
