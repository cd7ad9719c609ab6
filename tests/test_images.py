"""The image folder reader on small bitmaps."""

from __future__ import annotations

import struct

from cohortkit.sources.images import read_image_folders


def _bitmap(colours: list[list[tuple[int, int, int]]]) -> bytes:
    """A 24-bit bitmap; lines are stored from the last to the first, each padded to 4 bytes."""
    height, width = len(colours), len(colours[0])
    body = b"".join(b"".join(bytes(c) for c in line).ljust((3 * width + 3) // 4 * 4, b"\0") for line in reversed(colours))
    return struct.pack("<2sIHHIIiiHHIIiiII", b"BM", 54 + len(body), 0, 0, 54, 40, width, height, 1, 24, 0, len(body), 0, 0, 0, 0) + body


def test_folders_become_classes_and_parts(spark, tmp_path):
    # Made-up images; the third folder holds a damaged file only.
    for i in range(10):
        folder = tmp_path / ("old shoes+" if i % 2 else "bags")
        folder.mkdir(exist_ok=True)
        (folder / f"{i}.bmp").write_bytes(_bitmap([[(i, i, i), (0, 30, 61)], [(255, 255, 255), (1, 1, 3)], [(9, 9, 9), (0, 0, 0)]]))
    (tmp_path / "coats").mkdir()
    (tmp_path / "coats" / "77.bmp").write_bytes(b"BM damaged")
    rows = {r.image_id: r for r in read_image_folders(spark, str(tmp_path)).collect()}
    assert sorted(rows) == list(range(10))
    assert {(r.class_name, r.class_index) for r in rows.values()} == {("bags", 0), ("old shoes+", 1)}
    assert all((r.height, r.width, list(r.pixels)) == (3, 2, [i, 30, 255, 2, 9, 0]) for i, r in rows.items())
    assert sum(r.part == "validation" for r in rows.values()) == 2
    again = {r.image_id: r.part for r in read_image_folders(spark, str(tmp_path)).collect()}
    assert again == {i: r.part for i, r in rows.items()}
