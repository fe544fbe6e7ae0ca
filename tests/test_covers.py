"""A folder of covers keeps what it has and gains what was fetched."""

from __future__ import annotations

from pricelens.plans.covers import update_cover_folder
from pricelens.sources import schemas


def test_covers(spark, tmp_path):
    folder = tmp_path / "covers"
    folder.mkdir()
    (folder / "a.jpg").write_bytes(b"old")
    items = "".join(f'<li class="zg-item-immersion"><a class="a-link-normal" href="/x/dp/{i}"><img src="img/{i}"></a></li>'
                    for i in "abcde")
    pages = spark.createDataFrame([("u", items, None)], schemas.FETCHED_PAGES)
    images = spark.createDataFrame(
        [("img/a", 200, b"new"), ("img/b", 200, b"x"), ("img/b", 200, b"long"), ("img/b", 200, b"lonf"),
         ("img/c", 404, b"page"), ("img/d", 200, None)], schemas.IMAGE_RESPONSES)

    def update():
        return {r.isbn: r.status for r in update_cover_folder(pages, images, str(folder)).collect()}

    assert update() == {"a": "kept", "b": "written", "c": "to_fetch", "d": "to_fetch", "e": "to_fetch"}
    stored = {p.name: p.read_bytes() for p in folder.iterdir()}
    assert stored == {"a.jpg": b"old", "b.jpg": b"long"}
    assert update() == {"a": "kept", "b": "kept", "c": "to_fetch", "d": "to_fetch", "e": "to_fetch"}
    assert {p.name: p.stat().st_mtime_ns for p in folder.iterdir()}.keys() == stored.keys()
