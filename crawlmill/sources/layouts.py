"""Layouts of the five input files: headerless, unquoted, tab-separated UTF-8 text."""

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class FileLayout:
    """The ordered fields of an input file and their SQL types.

    A line is valid if its ``essential`` fields can be parsed. Jobs keep malformed lines of a
    ``tolerant`` file as rows with nulls, and reject or quarantine those of other files.
    """

    table: str
    file_name: str
    fields: dict[str, str]
    essential: tuple[str, ...]
    tolerant: bool = False

    def position(self, field: str) -> int:
        return list(self.fields).index(field)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.fields.items())


URLIDS = FileLayout(
    table="urlids",
    file_name="urlids.txt",
    fields={
        "url_id": "bigint",
        "protocol": "string",
        "host": "string",
        "path": "string",
    },
    essential=("url_id", "path"),
    tolerant=True,
)

URLINFOS = FileLayout(
    table="urlinfos",
    file_name="urlinfos.txt",
    fields={
        "url_id": "bigint",
        "depth": "int",
        "crawl_mark": "bigint",
        "http_code": "string",
        "byte_size": "bigint",
        "delay_a": "int",
        "delay_b": "int",
        "flag": "int",
    },
    essential=("url_id", "delay_a", "delay_b"),
)

PAGE_TAGS = FileLayout(
    table="page_tags",
    file_name="content.txt",
    fields={
        "url_id": "bigint",
        "tag_type": "int",
        "text_hash": "int",
        "text": "string",
    },
    essential=("url_id", "tag_type"),
    tolerant=True,
)

LINKS = FileLayout(
    table="links",
    file_name="links.txt",
    fields={
        "link_type": "string",
        "follow": "int",
        "src_id": "bigint",
        "dst_id": "bigint",
        "external_url": "string",
    },
    essential=("src_id", "dst_id"),
)

INCIDENCE = FileLayout(
    table="incidence",
    file_name="incidence.txt",
    fields={"group_key": "string", "item": "bigint"},
    essential=("group_key", "item"),
)

LAYOUTS = (URLIDS, URLINFOS, PAGE_TAGS, LINKS, INCIDENCE)
