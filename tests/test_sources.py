import io
import os
import struct
import zipfile
import zlib

from tidewater.sources.archives import read_zipped_csv


def _png(width, height):
    def chunk(kind, data):
        body = kind + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body) & 0xFFFFFFFF)
    raw = b"".join(b"\x00" + b"\x80" * width for _ in range(height))
    header = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_zipped_csv_members(spark, tmp_out):
    # made-up listings: a quoted comma, an empty cell, other column orders, an extra field, and a non-CSV member
    first = 'make,price\n"Ab, Cd",100\nEf,\n'
    second = "price,make\n7,Gh,spare\n,Ij\n"
    for i, text in enumerate((first, second)):
        with zipfile.ZipFile(os.path.join(tmp_out, f"part{i}.zip"), "w") as archive:
            archive.writestr(f"listings{i}.csv", text)
            archive.writestr("readme.txt", "not a table")
    with open(os.path.join(tmp_out, "ignored.txt"), "w") as fh:
        fh.write("not an archive")
    got = read_zipped_csv(spark, tmp_out, ["make", "price"])
    rows = sorted((r["member"], r["make"], r["price"]) for r in got.collect())
    assert rows == [("listings0.csv", "Ab, Cd", "100"), ("listings0.csv", "Ef", None),
                    ("listings1.csv", "Gh", "7"), ("listings1.csv", "Ij", None)]
    assert [r["extra_fields"] for r in got.where("make = 'Gh' OR make = 'Ef'").orderBy("make").collect()] == [None, ["spare"]]
