"""Reference model for endpoint discovery. Each public method returns the expected rows of the corresponding query."""

import re
from collections import Counter
from functools import cached_property

from jobglean.operators.discovery import (
    JOB_INDICATORS,
    LISTED_SITES_SQL,
    PAGINATION_WORDS,
    TEMPLATES,
    TOTAL_KEYS,
)
from jobglean.operators.monitoring import VALID_ENTRIES_SQL
from tests.brute_force import markup
from tests.brute_force.postings import firsts, group_rows, select
from tests.brute_force.values import (
    INVALID,
    JsonNumber,
    as_text,
    parse_bigint,
    first,
    parse_json,
)
from tests.support import sql_rows, table_rows

CONFIG_NAMES = (
    r"window\.__portal_config__ window\.portalConfig var\s+portalConfig const\s+portalConfig portal_config "
    r"portal\.config"
).split()
QUOTED, DIGITS = r"""['"]([^'"]+)['"]""", r"(\d+)"


def find_assigned_values(script, name_pattern, value_pattern):
    return re.findall(rf"(?i)(?:{name_pattern})\s*[:=]\s*{value_pattern}", script)


def collect_keys_to_depth(value, max_depth=4):
    children = (
        value.values()
        if isinstance(value, dict)
        else value[:1] if isinstance(value, list) else []
    )
    keys = set(value) if isinstance(value, dict) else set()
    return keys.union(
        *(
            collect_keys_to_depth(child, max_depth - 1)
            for child in children
            if max_depth > 1
        )
    )


def collect_strings(value):
    children = (
        [*value, *value.values()]
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )
    return (
        [value]
        if isinstance(value, str)
        else [text for child in children for text in collect_strings(child)]
    )


def detect_pagination_type(texts):
    text = " ".join(texts).lower()
    return (
        first(
            name
            for name, keywords in PAGINATION_WORDS.items()
            if re.search("|".join(keywords), text)
        )
        or "unknown"
    )


class DiscoveryModel:
    def __init__(self, data_dir, captures_table="captures"):
        self.data_dir = data_dir
        self.crawl = captures_table

    @cached_property
    def listings(self):
        return sql_rows(self.data_dir, LISTED_SITES_SQL + " ORDER BY site_ord")

    @cached_property
    def captures(self):
        """Captures deduplicated by ``capture_id`` and sorted in fetch order."""
        rows = firsts(table_rows(self.data_dir, self.crawl), "capture_id")
        return [
            row
            | dict(
                ok=row["status"] in range(200, 300),
                typed="application/json" in (row["content_type"] or "").lower(),
                json=parse_json(row["body"]),
                endpoint=(row["site_url"], row["method"], row["url"]),
                request=frozenset(row["params"] or ()),
            )
            for row in sorted(rows, key=lambda row: (row["seq"], row["capture_id"]))
        ]

    def _successful(self, kind):
        return [row for row in self.captures if row["kind"] == kind and row["ok"]]

    def admit_responses(self):
        for row in self.captures:
            json_verdict = (
                None
                if row["json"] is INVALID
                else "json" if row["json"] else "empty_json"
            )
            verdict = {
                "home": "html",
                "probe": (json_verdict or "bad_json") if row["typed"] else "wrong_type",
                "list": json_verdict or "bad_json",
                "detail": row["typed"] and json_verdict or "html",
            }.get(row["kind"], "unknown_kind")
            failure = "no_response" if row["status"] is None else "http_error"
            yield dict(
                capture_id=row["capture_id"],
                kind=row["kind"],
                verdict=verdict if row["ok"] else failure,
            )

    def inline_scripts(self):
        for row in firsts(self._successful("home"), "site_url"):
            for script_no, script in enumerate(markup.scripts(row["body"]), 1):
                yield dict(site_url=row["site_url"], script_no=script_no, script=script)

    def script_configs(self):
        for row in self.inline_scripts():
            script = row.pop("script")
            for pattern_no, name_pattern in enumerate(CONFIG_NAMES, 1):
                for config_text in re.findall(
                    rf"(?i){name_pattern}\s*=\s*(\{{[^;]+\}})", script
                )[:1]:
                    config = parse_json(config_text)
                    endpoints = find_assigned_values(
                        script, "apiEndpoint|apiUrl|endpoint", QUOTED
                    )
                    sizes = find_assigned_values(
                        script, "pageSize|page_size|itemsPerPage", DIGITS
                    )
                    if config is not INVALID:
                        endpoints = map(
                            config.get,
                            "api apiUrl apiEndpoint baseUrl endpoint".split(),
                        )
                        sizes = map(
                            config.get,
                            reversed("pageSize page_size itemsPerPage limit".split()),
                        )
                        sizes = (
                            str(
                                int(size) if isinstance(size, bool) else as_text(size)
                            ).strip()
                            for size in sizes
                        )
                    yield row | dict(
                        pattern_no=pattern_no,
                        config=config_text,
                        is_json=config is not INVALID,
                        endpoints=[
                            endpoint
                            for endpoint in endpoints
                            if isinstance(endpoint, str)
                        ],
                        page_size=parse_bigint(
                            first(
                                size
                                for size in sizes
                                if re.fullmatch("[+-]?[0-9]+", size)
                            )
                        ),
                    )

    def script_loose_hints(self):
        for row in self.inline_scripts():
            script = row.pop("script")
            endpoints = sum(
                (
                    find_assigned_values(script, name, QUOTED)
                    for name in "apiEndpoint apiUrl baseUrl endpoint".split()
                ),
                [],
            )
            sizes = sum(
                (
                    find_assigned_values(script, name, DIGITS)[:1]
                    for name in "pageSize page_size itemsPerPage".split()
                ),
                [],
            )
            if endpoints or sizes:
                yield row | dict(
                    endpoints=endpoints, page_size=parse_bigint(first(reversed(sizes)))
                )

    def site_hints(self):
        hints = sorted(
            [*self.script_configs(), *self.script_loose_hints()],
            key=lambda row: row["script_no"],
        )
        for site, rows in group_rows(hints, "site_url"):
            start = max(
                (
                    index
                    for index, row in enumerate(rows)
                    if row.get("is_json") and row["endpoints"]
                ),
                default=0,
            )
            page_size = first(
                row["page_size"]
                for row in reversed(rows)
                if row.get("is_json") or row["page_size"] is not None
            )
            yield site | dict(
                endpoints=sum((row["endpoints"] for row in rows[start:]), []),
                page_size=page_size,
            )

    def probe_plan(self):
        hints = {row["site_url"]: row for row in self.site_hints()}
        for site in {row["site_url"] for row in self.listings}:
            hint = hints.get(site, dict(endpoints=[], page_size=None))
            suffixes = [
                "/".join(["", *text.split("/")[-2:]]) if "/" in text else text
                for text in hint["endpoints"]
            ]
            candidates = []
            for template_no, (method, path) in enumerate(TEMPLATES, 1):
                matches = [
                    suffix.lower() in path.lower() or path.lower() in suffix.lower()
                    for suffix in suffixes
                ]
                candidates.append(
                    (
                        [*matches, True].index(True),
                        template_no,
                        method,
                        re.match(".*?://[^/?#]*", site)[0] + path,
                    )
                )
            for order, (_, template_no, method, url) in enumerate(
                sorted(candidates), 1
            ):
                page, default_size = (1, 10) if method == "POST" else (None, None)
                request = dict(
                    page=page,
                    page_size=(
                        default_size if hint["page_size"] is None else hint["page_size"]
                    ),
                )
                yield dict(
                    site_url=site,
                    template_no=template_no,
                    try_order=order,
                    method=method,
                    url=url,
                ) | request

    @cached_property
    def profiles(self):
        profiles_by_id = {}
        for row in self._successful("probe"):
            if row["typed"] and isinstance(body := row["json"], dict):
                job_fields = sorted(
                    key
                    for key in collect_keys_to_depth(body)
                    if re.search("(?i)" + "|".join(JOB_INDICATORS), key)
                )
                totals = (
                    total.written
                    for total in map(body.get, TOTAL_KEYS)
                    if isinstance(total, JsonNumber)
                )
                profiles_by_id[row["capture_id"]] = row | dict(
                    schema_keys=list(body),
                    job_fields=job_fields,
                    accepted=bool(job_fields),
                    pagination_type=detect_pagination_type(collect_strings(body)),
                    declared=parse_bigint(
                        first(total for total in totals if total.lstrip("-").isdigit())
                    ),
                )
        return profiles_by_id

    def probe_profiles(self):
        return select(
            self.profiles.values(),
            "capture_id",
            "schema_keys",
            "job_fields",
            "accepted",
            "pagination_type",
        )

    def probe_heuristic_audit(self):
        for row in self.profiles.values():
            strict_accepted = bool(
                set(map(str.lower, row["job_fields"]))
                & set(map(str.lower, JOB_INDICATORS))
            )
            strict_type = detect_pagination_type(row["schema_keys"])
            if row["accepted"] and (
                not strict_accepted or strict_type != row["pagination_type"]
            ):
                yield select([row], "capture_id", "site_url", "pagination_type")[
                    0
                ] | dict(strict_accepted=strict_accepted, strict_type=strict_type)

    @cached_property
    def trials(self):
        probed_endpoints = {
            row["endpoint"] for row in self.captures if row["kind"] == "probe"
        }
        capture_id_by_endpoint = {
            row["endpoint"]: row["capture_id"]
            for row in reversed(self._successful("probe"))
        }
        plan = [
            (row, (row["site_url"], row["method"], row["url"]))
            for row in self.probe_plan()
        ]
        return [
            self.profiles.get(capture_id_by_endpoint.get(key), dict(accepted=False))
            | row
            | dict(
                tried=key in probed_endpoints,
                answered=key in capture_id_by_endpoint,
                endpoint=row["url"],
            )
            for row, key in plan
        ]

    @cached_property
    def detected(self):
        return {
            row["site_url"]: row for row in reversed(self.trials) if row["accepted"]
        }

    def _per_site(self, selected_probes, *columns):
        for site in {row["site_url"] for row in self.listings}:
            yield {
                name: selected_probes.get(site, {}).get(name) for name in columns
            } | dict(site_url=site)

    def detect_endpoints(self):
        columns = "try_order method endpoint capture_id pagination_type schema_keys job_fields"
        return self._per_site(self.detected, *columns.split())

    def detect_endpoints_without_scripts(self):
        selected_probes = {}
        for row in sorted(
            (row for row in self.trials if row["accepted"]),
            key=lambda row: -row["template_no"],
        ):
            hinted = self.detected[row["site_url"]]
            comparison = dict(
                same_with_hints=row is hinted,
                probes_saved=row["template_no"] - hinted["try_order"],
            )
            selected_probes[row["site_url"]] = row | comparison
        return self._per_site(
            selected_probes,
            *"template_no method endpoint pagination_type same_with_hints probes_saved".split(),
        )

    def probe_frontier(self):
        candidates = firsts(
            [row for row in self.trials if row["accepted"] or not row["tried"]],
            "site_url",
        )
        return select(
            [row for row in candidates if not row["tried"]],
            *"site_url try_order method url page page_size".split(),
        )

    def template_coverage(self):
        chosen_counts = Counter(row["template_no"] for row in self.detected.values())
        for template_no in range(1, 7):
            rows = [row for row in self.trials if row["template_no"] == template_no]
            stage_counts = {
                stage: sum(row[stage] for row in rows)
                for stage in ("tried", "answered", "accepted")
            }
            yield stage_counts | dict(
                template_no=template_no, chosen=chosen_counts[template_no]
            )

    def refresh_endpoint_cache(self):
        entries = sql_rows(
            self.data_dir, VALID_ENTRIES_SQL + " ORDER BY run_at, entry_no"
        )
        cache = {
            e["site_url"]: e["endpoint_used"]
            for e in entries
            if e["status"] == "success" and e["endpoint_used"]
        }
        current = {row["site_url"]: row["endpoint"] for row in self.detect_endpoints()}
        for site in cache.keys() | self.detected.keys():
            old = cache.get(site)
            new = current.get(site, cache.get(site))
            changes = dict(
                unlisted=site not in current,
                new=not old,
                lost=not new,
                same=old == new,
                moved=True,
            )
            yield dict(
                site_url=site,
                old_endpoint=old,
                endpoint=new,
                change=first(filter(changes.get, changes)),
            )
