"""Small GeoTIFF files in every layout that the reader knows."""

import struct
import zlib

import numpy as np

SIZES = {"u2": (3, 2), "u4": (4, 4), "u8": (16, 8), "f8": (12, 8)}


def tiff_bytes(grid, transform=None, nodata=None, order="<", big=False, tile=None, strip=3,
               deflate=False, predictor=1, scaled=False, point=False, empty=()):
    """A file of ``grid``; the blocks numbered in ``empty`` are left out of it."""
    height, width = grid.shape
    if tile:
        blocks = [np.pad(x, [(0, tile - x.shape[0]), (0, tile - x.shape[1])])
                  for r in range(0, height, tile) for c in range(0, width, tile)
                  for x in [grid[r:r + tile, c:c + tile]]]
    else:
        blocks = [grid[r:r + strip] for r in range(0, height, strip)]
    data = [b"" if k in empty else packed(x, order, deflate, predictor)
            for k, x in enumerate(blocks)]
    word = "u8" if big else "u4"
    start = 16 if big else 8
    places = start + np.cumsum([0, *map(len, data)])
    offsets = [0 if k in empty else int(places[k]) for k in range(len(data))]
    tags = {256: ("u4", [width]), 257: ("u4", [height]), 258: ("u2", [32]),
            259: ("u2", [8 if deflate else 1]), 277: ("u2", [1]), 317: ("u2", [predictor]),
            339: ("u2", [3])}
    if tile:
        tags |= {322: ("u2", [tile]), 323: ("u2", [tile]), 324: (word, offsets),
                 325: (word, [len(x) for x in data])}
    else:
        tags |= {278: ("u2", [strip]), 273: (word, offsets), 279: (word, [len(x) for x in data])}
    if transform:
        a, b, c, d, e, f = transform
        if scaled:
            tags |= {33550: ("f8", [a, -e, 0]), 33922: ("f8", [2, 1, 0, c + 2 * a, f + e, 0])}
        else:
            tags[34264] = ("f8", [a, b, 0, c, d, e, 0, f, 0, 0, 0, 0, 0, 0, 0, 1])
    if point:
        tags[34735] = ("u2", [1, 1, 0, 1, 1025, 0, 1, 2])
    text = None if nodata is None else repr(nodata).encode() + b"\0"
    return _joined(order, big, data, int(places[-1]), tags, text)


def packed(block, order, deflate, predictor):
    if predictor == 3:
        planes = block.astype(">f4").view(np.uint8).reshape(*block.shape, 4)
        planes = planes.transpose(0, 2, 1).reshape(len(block), -1)
        raw = np.diff(planes, axis=1, prepend=np.uint8(0)).astype(np.uint8).tobytes()
    elif predictor == 2:
        steps = np.diff(block.astype("f4").view(np.uint32), axis=1, prepend=np.uint32(0))
        raw = steps.astype(order + "u4").tobytes()
    else:
        raw = block.astype(order + "f4").tobytes()
    return zlib.compress(raw) if deflate else raw


def _joined(order, big, data, table, tags, text):
    word, count, size = ("Q", "Q", 20) if big else ("I", "H", 12)
    fields = {tag: (*SIZES[kind], np.array(values, order + kind).tobytes())
              for tag, (kind, values) in tags.items()}
    if text is not None:
        fields[42113] = (2, 1, text)
    room = struct.calcsize(order + word)
    far = table + struct.calcsize(order + count) + size * len(fields) + room
    entries, tail = b"", b""
    for tag, (kind, width, held) in sorted(fields.items()):
        entries += struct.pack(order + "HH" + word, tag, kind, len(held) // width)
        if len(held) > room:
            entries += struct.pack(order + word, far + len(tail))
            tail += held
        else:
            entries += held.ljust(room, b"\0")
    head = (b"II" if order == "<" else b"MM") + (
        struct.pack(order + "HHHQ", 43, 8, 0, table) if big else struct.pack(order + "HI", 42, table))
    return b"".join([head, *data, struct.pack(order + count, len(fields)), entries,
                     struct.pack(order + word, 0), tail])
