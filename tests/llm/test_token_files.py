"""Token files of any size and byte pattern. All tokens are made up for the tests."""

import random

import numpy as np
import pytest

from starlens.llm import token_files


@pytest.fixture
def small_splits(spark):
    """Files are split every 64 bytes and none may be read whole."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "64",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.sources.binaryFile.maxLength": "100",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def brute_counts(tokens, separator):
    counts = [0]
    for token in tokens:
        if token == separator:
            counts.append(0)
        else:
            counts[-1] += 1
    return counts if counts[-1] else counts[:-1]


@pytest.mark.parametrize(("separator", "width"), [(2, 2), (10, 2), (0, 2), (50256, 2), (0x0A0B, 2), (0xBBEF, 2), (3, 4)])
def test_files_are_read_in_parts(spark, tmp_path, small_splits, separator, width):
    pick = random.Random(separator)
    near = [separator, separator << 8 & 0xFFFF, separator >> 8, 10, 2560, 266, 0xBBEF, 0x0ABF, 7]
    files = {f"f{i}": [pick.choice(near) for _ in range(pick.randint(1, 900))] for i in range(6)}
    files["marked"] = [0xBBEF, 0x0ABF, separator, 5, 10, separator]
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, f"<u{width}").tobytes())
    found = token_files.token_counts(spark, str(tmp_path), separator, width).collect()
    for name, tokens in files.items():
        own = sorted((r for r in found if r.path.endswith("/" + name)), key=lambda r: r.document)
        counts = brute_counts(tokens, separator)
        assert [r.n_tokens for r in own] == counts
        assert [r.document for r in own] == list(range(len(counts)))
        assert [r.start for r in own] == [sum(counts[:i]) + i for i in range(len(counts))]
