"""Reference model for ingested postings. Each public method returns the expected rows of the corresponding query."""

import re
from collections import Counter, defaultdict
from functools import cached_property
from itertools import pairwise

from jobglean.operators.deduplication import RAW_IDENTITY_KEYS, STORED_FIELDS
from jobglean.operators.enrichment import DETAIL_PATHS, LINK_ID_KEYS, LINK_KEYS
from jobglean.operators.normalization import FIELD_ALIASES, SITE_URL_KEYS
from jobglean.schemas import JOB_FIELDS
from tests.brute_force import values
from tests.brute_force.markup import extract_text
from tests.brute_force.values import first, first_truthy, job_key, resolve_url
from tests.support import table_rows


def select(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def group_rows(rows, *key_columns):
    """Group rows by the key columns and return (key dict, rows) pairs in order of first appearance."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return [(dict(zip(key_columns, key)), group) for key, group in groups.items()]


def firsts(rows, *key_columns):
    return [group[0] for _, group in group_rows(rows, *key_columns)]


def find_present_aliases(posting, field):
    return [key for key in FIELD_ALIASES[field] if posting.get(key) is not None]


def derive_posting_fields(posting, site_url, fetched_at):
    """Derive a posting's normalized fields, source site, deduplication key and candidate detail URLs."""
    row = {
        field: first(
            values.as_text(posting[key]).strip()
            for key in find_present_aliases(posting, field)
        )
        for field in FIELD_ALIASES
    }
    row["date_text"] = row["date_posted"]
    row["rule"], row["date_posted"] = values.parse_standard_date(
        row["date_text"], fetched_at
    )
    row["site"], row["from_key"] = "", None
    for key in reversed(SITE_URL_KEYS):
        if url_match := re.match(
            r"(?i)([a-z][a-z0-9+.-]*:)?(//[^/?#]+)", str(posting.get(key))
        ):
            row["site"], row["from_key"] = (
                url_match[1] or "https:"
            ).lower() + url_match[2], key
    row["source_site"] = site_url or row["site"]
    row["description_text"] = extract_text(row["description_html"])
    row["dedup_key"] = job_key(row["title"], row["location"], row["source_site"])
    row["candidates"] = {}
    if site_url:
        row["link_id"] = first_truthy(posting, LINK_ID_KEYS)
        row["link"] = first(
            link
            for link in map(posting.get, LINK_KEYS)
            if isinstance(link, str) and link
        )
        row["link_url"] = resolve_url(site_url, row["link"])
        paths = DETAIL_PATHS + DETAIL_PATHS[-3:] if row["link_id"] else ()
        urls = [
            row["link_url"],
            *(resolve_url(site_url, path + row["link_id"]) for path in paths),
        ]
        row["candidates"] = {
            candidate_no: url
            for candidate_no, url in enumerate(urls)
            if url is not None
        }
    return row | {"job_json": posting}


class PostingsModel:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    @cached_property
    def rows(self):
        raw_rows = sorted(
            table_rows(self.data_dir, "raw_postings"), key=lambda row: row["posting_id"]
        )
        parsed = ((row, values.parse_json_object(row["payload"])) for row in raw_rows)
        return [
            row | derive_posting_fields(posting, row["site_url"], row["fetched_at"])
            for row, posting in parsed
            if posting is not None
        ]

    @cached_property
    def sited(self):
        return [row for row in self.rows if row["site_url"]]

    @cached_property
    def by_batch(self):
        return firsts(
            sorted(self.rows, key=lambda row: row["batch_no"]), "batch_no", "dedup_key"
        )

    @cached_property
    def archive(self):
        rows = table_rows(self.data_dir, "job_archive")
        sorted_rows = sorted(
            rows, key=lambda row: (row["run_date"], -row["archive_id"])
        )
        return {
            job_key(row["title"], row["location"], row["source_site"]): row
            for row in sorted_rows
        }

    def normalize_postings(self):
        return select(self.rows, "posting_id", *JOB_FIELDS)

    def normalize_and_dedup(self):
        return select(
            firsts(self.rows, "dedup_key"), "dedup_key", "posting_id", *JOB_FIELDS
        )

    def parse_posted_dates(self):
        return select(self.rows, "posting_id", "date_text", "rule", "date_posted")

    def parse_posted_dates_extended(self):
        for row in self.rows:
            date = values.parse_extended_date(row["date_text"], row["fetched_at"])
            yield dict(
                posting_id=row["posting_id"],
                date_posted=date,
                changed=date != row["date_posted"],
            )

    def infer_source_site(self):
        return select(self.rows, "posting_id", "site", "from_key")

    def posting_links(self):
        return select(self.sited, "posting_id", "link_id", "link", "link_url")

    def detail_candidates(self):
        for row in self.rows:
            for candidate_no, url in row["candidates"].items():
                yield dict(
                    posting_id=row["posting_id"],
                    candidate_no=candidate_no,
                    url=url,
                    json_only=candidate_no > 10,
                )

    def quarantine_postings(self):
        for row in select(
            table_rows(self.data_dir, "raw_postings"),
            "posting_id",
            "batch_no",
            "site_url",
            "payload",
        ):
            value = values.parse_json(row["payload"])
            if value is values.INVALID:
                yield row | {
                    "reason": (
                        "not_json" if (row["payload"] or "").strip() else "missing"
                    )
                }
            elif not isinstance(value, dict):
                yield row | {"reason": "not_object"}

    def html_to_text(self):
        for row in table_rows(self.data_dir, "job_archive"):
            yield dict(
                archive_id=row["archive_id"],
                description_text=extract_text(row["description_html"]),
            )

    def alias_usage(self):
        resolved_aliases = [
            dict(
                site_url=row["site_url"] or "",
                field=field,
                spelling=aliases[0],
                hides=len(aliases) > 1,
            )
            for row in self.rows
            for field in FIELD_ALIASES
            if (aliases := find_present_aliases(row["job_json"], field))
        ]
        for key, rows in group_rows(resolved_aliases, "site_url", "field", "spelling"):
            yield key | dict(
                postings=len(rows), shadowing=sum(row["hides"] for row in rows)
            )

    def posting_key_profile(self):
        type_names = {
            bool: "boolean",
            values.JsonNumber: "number",
            str: "string",
            list: "array",
            dict: "object",
        }
        key_occurrences = [
            dict(
                key_name=key,
                value_type=type_names.get(type(value), "null"),
                site=row["site_url"],
            )
            for row in self.rows
            for key, value in row["job_json"].items()
        ]
        for key, rows in group_rows(key_occurrences, "key_name", "value_type"):
            field = first(
                field
                for field, aliases in FIELD_ALIASES.items()
                if key["key_name"] in aliases
            )
            yield key | dict(
                field=field,
                postings=len(rows),
                sites=len({row["site"] for row in rows if row["site"]}),
            )

    def field_completeness(self):
        columns = {name: name for name in ("job_id", "title", "location", "apply_url")}
        columns |= {"description": "description_text", "date": "date_posted"}
        for key, rows in group_rows(self.rows, "source_site"):
            counts = {
                f"with_{name}": sum(bool(row[column]) for row in rows)
                for name, column in columns.items()
            }
            n_complete = sum(
                all(row[column] for column in columns.values()) for row in rows
            )
            yield key | counts | dict(
                postings=len(rows), complete_share=n_complete / len(rows)
            )

    def schema_drift(self):
        for site, site_rows in group_rows(self.sited, "site_url"):
            majority_keys = {}
            for batch, rows in group_rows(site_rows, "batch_no"):
                counts = Counter(key for row in rows for key in row["job_json"])
                majority_keys[batch["batch_no"]] = {
                    key for key, count in counts.items() if count > len(rows) / 2
                }
            for prev_batch, batch_no in pairwise(sorted(majority_keys)):
                for key in majority_keys[prev_batch] ^ majority_keys[batch_no]:
                    change = "added" if key in majority_keys[batch_no] else "removed"
                    yield site | dict(
                        batch_no=batch_no,
                        key_name=key,
                        previous_batch=prev_batch,
                        change=change,
                    )

    def site_date_order(self):
        slash_date_rows = [
            row
            for row in self.sited
            if re.fullmatch(r"(?a)\d\d?/\d\d?/\d{4}", row["date_text"] or "")
        ]
        months = range(1, 13)
        unambiguous_days = range(13, 32)
        for site, rows in group_rows(slash_date_rows, "site_url"):
            pairs = [tuple(map(int, row["date_text"].split("/")[:2])) for row in rows]
            day_first = sum(a in unambiguous_days and b in months for a, b in pairs)
            month_first = sum(b in unambiguous_days and a in months for a, b in pairs)
            ambiguous = sum(a != b and a in months and b in months for a, b in pairs)
            order = (
                "unknown"
                if day_first == month_first
                else "day_first" if day_first > month_first else "month_first"
            )
            counts = dict(
                day_first=day_first, month_first=month_first, ambiguous=ambiguous
            )
            yield site | counts | dict(
                date_order=order, misread=ambiguous * (order == "day_first")
            )

    def parse_posted_dates_by_site(self):
        day_first_sites = {
            row["site_url"]
            for row in self.site_date_order()
            if row["date_order"] == "day_first"
        }
        for row in self.rows:
            date = row["date_posted"]
            if row["site_url"] in day_first_sites and re.fullmatch(
                r"..?/..?/....", row["date_text"] or ""
            ):
                date = (
                    values.parse_standard_date(
                        row["date_text"].replace("/", "-"), None
                    )[1]
                    or date
                )
            yield dict(
                posting_id=row["posting_id"],
                date_posted=date,
                corrected=date != row["date_posted"],
            )

    def dedup_raw_postings(self):
        def build_key(posting):
            return job_key(
                *(first_truthy(posting, keys) for keys in RAW_IDENTITY_KEYS.values())
            )

        for key, rows in group_rows(
            [row | {"dedup_key": build_key(row["job_json"])} for row in self.rows],
            "dedup_key",
        ):
            yield key | dict(
                posting_id=rows[0]["posting_id"],
                payload=rows[0]["payload"],
                copies=len(rows),
            )

    def duplicate_counts(self):
        retained_ids = {row["posting_id"] for row in firsts(self.rows, "dedup_key")}
        for key, rows in group_rows(self.rows, "batch_no", "source_site"):
            n_retained = sum(row["posting_id"] in retained_ids for row in rows)
            yield key | dict(
                postings=len(rows), kept=n_retained, removed=len(rows) - n_retained
            )

    def dedup_incremental(self):
        new_rows = firsts(
            [row for row in self.by_batch if row["dedup_key"] not in self.archive],
            "dedup_key",
        )
        return select(
            new_rows,
            "dedup_key",
            "posting_id",
            "batch_no",
            "source_site",
            "job_id",
            "title",
            "location",
        )

    def dedup_with_reset(self):
        return select(
            self.by_batch,
            "batch_no",
            "dedup_key",
            "posting_id",
            "source_site",
            "title",
            "location",
        )

    def upsert_job_store(self):
        store = {
            key: row | dict(dedup_key=key, last_batch=None, origin="archive")
            for key, row in self.archive.items()
        }
        for row in self.by_batch:
            origin = "updated" if row["dedup_key"] in self.archive else "inserted"
            store[row["dedup_key"]] = row | dict(
                last_batch=row["batch_no"], origin=origin
            )
        return select(
            store.values(), "dedup_key", *STORED_FIELDS, "last_batch", "origin"
        )

    def stream_job_store(self):
        columns = (
            "posting_id",
            "source_site",
            "job_id",
            "title",
            "location",
            "apply_url",
            "date_posted",
        )
        for key, rows in group_rows(
            sorted(self.rows, key=lambda row: row["fetched_at"]), "dedup_key"
        ):
            stats = dict(
                first_seen=rows[0]["fetched_at"],
                last_seen=rows[-1]["fetched_at"],
                sightings=len(rows),
            )
            yield key | select(rows, *columns)[-1] | stats

    def job_identity_clusters(self):
        clusters, first_id_by_key = {}, {}
        for row in table_rows(self.data_dir, "job_archive"):
            cluster = clusters[row["archive_id"]] = {row["archive_id"]}
            normalized = tuple(
                (row[name] or "").strip().lower()
                for name in ("title", "location", "source_site")
            )
            url = re.match("https?://", row["apply_url"] or "") and row["apply_url"]
            match_keys = [
                normalized[0] and normalized,
                row["job_id"] and (row["source_site"], row["job_id"]),
                url,
            ]
            for match_key in filter(None, match_keys):
                cluster |= clusters[
                    first_id_by_key.setdefault(match_key, row["archive_id"])
                ]
            clusters.update(dict.fromkeys(cluster, cluster))
        return [
            dict(archive_id=id_, cluster_id=min(ids), cluster_size=len(ids))
            for id_, ids in clusters.items()
        ]
