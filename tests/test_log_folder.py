"""Growing log files read as a batch and followed as a stream, in ranges of a few bytes."""

from __future__ import annotations

import io
import os

import pyarrow as pa
import pytest

from quarry.sources import log_folder

# Made-up lines: empty ones, characters of several bytes, other line ends, a last line without its line feed.
TEXT = "one\n\nzwölf Boxkämpfer\r\n日本語\x0btext same line\n\n" + "long " * 40 + "\nunfinished"


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_ranges_share_the_lines_out(monkeypatch, block, size):
    monkeypatch.setattr(log_folder, "BLOCK", block)
    data = TEXT.encode()
    file = pa.PythonFile(io.BytesIO(data), mode="r")
    found = [
        line
        for start in range(0, len(data), size)
        for lines in log_folder.lines_ending_in(file, start, min(start + size, len(data)))
        for line in lines
    ]
    assert found == data.split(b"\n")[:-1]


def test_a_followed_folder_equals_a_batch_read(spark, scratch):
    folder, checkpoint, sink = f"{scratch}/logs", f"{scratch}/ck", f"{scratch}/sink"
    files = {"a/web-1": TEXT * 3, "b/web+2 x": "only\n", "empty": "", "later": "new\nfile\n"}
    os.makedirs(f"{folder}/a")
    os.makedirs(f"{folder}/b")
    seen = {}
    for turn, share in enumerate((0.3, 0.5, 0.5, 1)):
        for name, text in files.items():
            data = text.encode()
            if name != "later" or share == 1:
                with open(f"{folder}/{name}", "wb") as file:
                    file.write(data[: int(len(data) * share)])
                for n in range(data[: int(len(data) * share)].count(b"\n")):
                    seen.setdefault((name, n + 1), turn)
        log_folder.follow_folder(spark, folder, checkpoint, sink).awaitTermination()
    want = {(name, n + 1, line) for name, text in files.items() for n, line in enumerate(text.split("\n")[:-1])}
    followed = log_folder.followed_lines(spark, sink).collect()
    assert {(r["log_file"], r["line_no"], r["line"]) for r in followed} == want and len(followed) == len(want)
    batches = sorted({r["batch_id"] for r in followed})
    turns = sorted(set(seen.values()))
    assert {(r["log_file"], r["line_no"]): turns[batches.index(r["batch_id"])] for r in followed} == seen
    batch = log_folder.read_folder(spark, f"file:{folder}").collect()
    assert {tuple(r) for r in batch} == want and len(batch) == len(want)
