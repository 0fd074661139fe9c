"""Tests for how sitemap writes for many small sites are distributed across tasks."""

from crawlmill.plans import publishing
from tests.support import table


def test_small_site_sitemaps_are_written_by_multiple_tasks(spark, tmp_path):
    sites = [(n, "https", f"site{n}.example", "/") for n in range(40)]
    for name, columns, rows in [
        ("urlids", "url_id protocol host path", sites),
        ("urlinfos", "url_id http_code", [(n, "200") for n in range(40)]),
        ("links", "src_id dst_id", [(0, 1)]),
    ]:
        table(spark, name, columns, rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    publishing.sitemap_export(spark, tmp_path, tmp_path / "out")
    for subdir in ("sitemaps", "indexes"):
        task_ids = [
            file.name.split("-")[1]
            for file in (tmp_path / "out" / subdir).rglob("*.xml")
        ]
        assert len(task_ids) == 40 and len(set(task_ids)) > 4
