"""Reference model for list, detail and end-to-end queries. Public methods return the same-named query's expected rows."""

import json
import re
from collections import Counter
from functools import cached_property

from jobglean.operators import adverts
from jobglean.operators.listing import ARRAY_KEYS, CURSOR_KEYS
from jobglean.schemas import JOB_FIELDS
from tests.brute_force import markup
from tests.brute_force.discovery import DiscoveryModel
from tests.brute_force.postings import (
    PostingsModel,
    derive_posting_fields,
    firsts,
    group_rows,
    select,
)
from tests.brute_force.values import (
    INVALID,
    JsonNumber,
    as_text,
    first,
    first_truthy,
    job_key,
    resolve_url,
)
from tests.support import table_rows

JOB_COLUMNS = ("dedup_key", "site_ord", "page_no", "item_no", *JOB_FIELDS)


def has_more(body, params):
    paging_key = first(
        key
        for key in ("hasMore", "has_more", "nextPage", "totalPages", "total_pages")
        if key in body
    )
    value = body.get(paging_key)
    page = params.get("page") or ""
    if paging_key in ("totalPages", "total_pages"):
        is_numeric = isinstance(value, JsonNumber) or re.fullmatch("[0-9]+", str(value))
        return bool(
            is_numeric
            and re.fullmatch("[+-]?[0-9]+", page)
            and int(page) < float(as_text(value))
        )
    return {None: True, "nextPage": value is not None}.get(paging_key, bool(value))


def next_request(pagination_type, pages):
    """Return the request parameters for the page after ``pages``, or None at the end of the list."""
    last_page = pages[-1] if pages else dict(has_more=True, item_count=50)
    if pagination_type == "page_based" and last_page["has_more"]:
        return dict(page=str(len(pages) + 1), pageSize="50")
    if pagination_type == "offset_based" and last_page["item_count"] >= 50:
        return dict(offset=str(50 * len(pages)), limit="50")
    if pagination_type == "cursor_based" and last_page.get("next_cursor"):
        return dict(pageSize="50", cursor=last_page["next_cursor"])
    return (
        None
        if pages
        else {"cursor_based": dict(pageSize="50"), "unknown": {}}.get(pagination_type)
    )


def iter_page_items(page):
    for item_no, item in enumerate(page["json"].get(page["array_key"], []), 1):
        if isinstance(item, dict):
            yield page | derive_posting_fields(
                item, page["site_url"], page["fetched_at"]
            ) | dict(item_no=item_no)


def parse_detail(row):
    fields = dict.fromkeys(
        [
            "description",
            "description_text",
            "is_html",
            "rule_no",
            "tag",
            "selector_no",
            "link",
        ]
    )
    fields.update(format="json", usable=bool(row["json"]))
    if not row["typed"] or row["json"] is INVALID:
        fields.update(format="html", usable=True)
        page = markup.Page(row["body"])
        for rule_no, element in markup.find_rule_matches(
            page, markup.DESCRIPTION_RULES
        )[:1]:
            fields.update(
                rule_no=rule_no,
                tag=element.tag,
                description_text=" ".join(element.words()),
                is_html=True,
            )
        for selector_no, element in reversed(
            markup.find_rule_matches(page, markup.APPLY_RULES)
        ):
            if link := element["href"] or element["data-href"]:
                fields.update(selector_no=selector_no, link=link)
    elif isinstance(row["json"], dict):
        levels = [row["json"]]
        while isinstance(levels[-1].get("data"), dict):
            levels.append(levels[-1]["data"])
        if text := first(
            filter(
                None,
                (first_truthy(level, adverts.DESCRIPTION_KEYS) for level in levels),
            )
        ):
            fields.update(
                description=text,
                description_text=markup.extract_text(text),
                is_html=set("<>") <= set(text),
            )
        fields.update(link=first_truthy(row["json"], adverts.APPLY_KEYS))
    return (
        row
        | fields
        | dict(application_url=resolve_url(row["site_url"], fields["link"]))
    )


def is_found_and_intact(old, new):
    found = bool(
        new
        and new["job_id"] == old["job_id"]
        and (new["date_posted"] or not old["date_posted"])
    )
    retains_apply_url = found and (
        old["apply_url"] is None or new["apply_url"] is not None
    )
    return (
        found,
        retains_apply_url and new["description_text"] == old["description_text"],
    )


class Crawl(DiscoveryModel, PostingsModel):
    @cached_property
    def pages(self):
        probes = {
            row["endpoint"]: row["json"] for row in reversed(self._successful("probe"))
        }
        pages = []
        for row in self._successful("list"):
            body, probe = (
                value if isinstance(value, dict) else {}
                for value in (row["json"], probes.get(row["endpoint"]))
            )
            arrays = {
                key: value for key, value in body.items() if isinstance(value, list)
            }
            keys = [key for key in ARRAY_KEYS if key in arrays]
            keys += [
                key for key in probe if isinstance(first(arrays.get(key, [])), dict)
            ]
            pagination = dict(
                has_more=has_more(body, dict(row["request"])),
                next_cursor=first_truthy(body, CURSOR_KEYS),
            )
            pages.append(
                row
                | pagination
                | dict(
                    array_key=first(keys), item_count=len(arrays.get(first(keys), []))
                )
            )
        return pages

    @cached_property
    def readable_pages(self):
        return [page for page in self.pages if isinstance(page["json"], dict)]

    @cached_property
    def list_answers(self):
        return {
            (page["endpoint"], page["request"]): page for page in reversed(self.pages)
        }

    def _walk(self, endpoint, pagination_type):
        """Paginate an endpoint; return its pages and the parameters of the request that lacks a response, if any."""
        pages = []
        while (params := next_request(pagination_type, pages)) is not None:
            page = self.list_answers.get((endpoint, frozenset(params.items())))
            if page is None:
                return pages, params
            if not page["item_count"] or any(
                page["capture_id"] == visited["capture_id"] for visited in pages
            ):
                break
            pages.append(
                page | dict(page_no=len(pages) + 1, page_cursor=params.get("cursor"))
            )
        return pages, None

    def _chains(self, pagination_type, *extra_columns):
        pages = [
            page
            for endpoint in {p["endpoint"] for p in self.pages}
            for page in self._walk(endpoint, pagination_type)[0]
        ]
        return select(
            pages,
            "site_url",
            "method",
            "url",
            "page_no",
            "capture_id",
            "item_count",
            *extra_columns,
        )

    def list_page_signals(self):
        return select(
            self.readable_pages, "capture_id", "item_count", "has_more", "next_cursor"
        )

    def list_page_items(self):
        items = [item for page in self.readable_pages for item in iter_page_items(page)]
        return select(
            items, "capture_id", "item_no", "array_key", "job_id", "title", "job_json"
        )

    def page_number_chain(self):
        return self._chains("page_based")

    def offset_chain(self):
        return self._chains("offset_based")

    def cursor_chain(self):
        return self._chains("cursor_based", "page_cursor")

    def repeated_list_pages(self):
        non_empty_pages = [
            page
            for page in firsts(self.pages, "endpoint", "request")
            if page["item_count"]
        ]
        for _, (original, *duplicates) in group_rows(
            non_empty_pages, "endpoint", "body"
        ):
            for row in select(duplicates, "capture_id", "site_url", "url"):
                yield row | dict(first_capture_id=original["capture_id"])

    @cached_property
    def walks(self):
        return {
            site: self._walk((site, e["method"], e["url"]), e["pagination_type"])
            for site, e in self.detected.items()
        }

    @cached_property
    def collected(self):
        return {
            site: [item for page in pages for item in iter_page_items(page)]
            for site, (pages, _) in self.walks.items()
        }

    def collect_postings(self):
        items = [item for items in self.collected.values() for item in items]
        return select(
            items,
            "site_url",
            "page_no",
            "item_no",
            "capture_id",
            "fetched_at",
            "job_id",
            "job_json",
        )

    def crawl_frontier(self):
        attempts = Counter(
            (*row["endpoint"], row["request"])
            for row in self.captures
            if row["kind"] == "list"
        )
        for row in select(
            self.detected.values(), "site_url", "method", "endpoint", "pagination_type"
        ):
            if (params := self.walks[row["site_url"]][1]) is not None:
                yield row | dict(
                    next_page=params.get("page") and int(params["page"]),
                    next_offset=params.get("offset") and int(params["offset"]),
                    next_cursor=params.get("cursor"),
                    page_size=50 if params else None,
                    failed_attempts=attempts[
                        row["site_url"],
                        row["method"],
                        row["endpoint"],
                        frozenset(params.items()),
                    ],
                )

    def list_completeness(self):
        for row in select(
            self.detected.values(), "site_url", "pagination_type", "declared"
        ):
            count = len(self.collected[row["site_url"]])
            yield row | dict(
                collected=count,
                missing=(
                    None if row["declared"] is None else max(row["declared"] - count, 0)
                ),
            )

    @cached_property
    def details(self):
        return [parse_detail(row) for row in self._successful("detail")]

    @cached_property
    def detail_answers(self):
        return {
            (row["site_url"], row["url"]): row
            for row in firsts(self.details, "site_url", "url")
            if row["usable"]
        }

    def _winner(self, posting):
        candidates = (
            (candidate_no, self.detail_answers.get((posting["site_url"], url)))
            for candidate_no, url in posting["candidates"].items()
        )
        return (
            first(
                detail | dict(candidate_no=candidate_no)
                for candidate_no, detail in candidates
                if detail
            )
            or {}
        )

    def detail_json_fields(self):
        json_details = [
            row
            for row in self.details
            if row["format"] == "json" and isinstance(row["json"], dict)
        ]
        return select(
            json_details, "capture_id", "description", "is_html", "application_url"
        )

    def detail_html_apply_url(self):
        return select(
            [row for row in self.details if row["format"] == "html"],
            "capture_id",
            "selector_no",
            "application_url",
        )

    def detail_html_description(self, markups):
        pages = [
            row | dict(markup=markups[row["capture_id"]])
            for row in self.details
            if row["format"] == "html"
        ]
        return select(
            pages, "capture_id", "rule_no", "tag", "markup", "description_text"
        )

    def match_details(self):
        for row in self.rows:
            detail = self._winner(row)
            yield {
                name: detail.get(name)
                for name in ("candidate_no", "url", "capture_id", "format")
            } | dict(posting_id=row["posting_id"])

    def _enriched(self, posting, markups):
        detail = self._winner(posting)
        detail_fields = dict(
            full_description=detail.get("description")
            or markups.get(detail.get("capture_id")),
            description_html=detail.get("is_html"),
            application_url=detail.get("application_url"),
        )
        return posting["job_json"] | {
            key: value for key, value in detail_fields.items() if value is not None
        }

    def enrich_postings(self, markups):
        for row in self.rows:
            detail = self._winner(row)
            detail_fields = {
                name: detail.get(name)
                for name in (
                    "capture_id",
                    "description_text",
                    "is_html",
                    "application_url",
                )
            }
            yield detail_fields | dict(
                posting_id=row["posting_id"], job_json=self._enriched(row, markups)
            )

    def enrichment_gain(self):
        for site, rows in group_rows(self.sited, "site_url"):
            matches = [(row, detail) for row in rows if (detail := self._winner(row))]
            url_pairs = [
                (row["apply_url"], detail["application_url"])
                for row, detail in matches
                if detail["application_url"]
            ]
            yield site | dict(
                postings=len(rows),
                matched=len(matches),
                descriptions_gained=sum(
                    bool(detail["description_text"])
                    for row, detail in matches
                    if not row["description_text"]
                ),
                apply_urls_gained=sum(not old for old, _ in url_pairs),
                apply_urls_changed=sum(old != new for old, new in url_pairs if old),
            )

    def detail_frontier(self):
        attempted = {
            (row["site_url"], row["url"])
            for row in self.captures
            if row["kind"] == "detail"
        }
        pending = [
            row
            | dict(
                url=first(
                    url
                    for url in row["candidates"].values()
                    if (row["site_url"], url) not in attempted
                )
            )
            for row in self.sited
            if not self._winner(row)
        ]
        for group_key, rows in group_rows(
            [row for row in pending if row["url"]], "site_url", "url"
        ):
            yield group_key | dict(
                postings=len(rows), first_posting_id=rows[0]["posting_id"]
            )

    def detail_pattern_yield(self):
        for site, details in group_rows(
            filter(None, map(self._winner, self.sited)), "site_url"
        ):
            match_counts = Counter(sorted(detail["candidate_no"] for detail in details))
            for rank, (candidate_no, count) in enumerate(match_counts.most_common(), 1):
                yield site | dict(
                    candidate_no=candidate_no,
                    wins=count,
                    share=count / len(details),
                    preference=rank,
                )

    @cached_property
    def listed_postings(self):
        return [
            item | site
            for site in self.listings
            for item in self.collected.get(site["site_url"], [])
        ]

    def harvest_jobs_list_only(self):
        return select(firsts(self.listed_postings, "dedup_key"), *JOB_COLUMNS)

    def harvest_jobs(self, markups):
        jobs = [
            row
            | derive_posting_fields(
                self._enriched(row, markups), row["site_url"], row["fetched_at"]
            )
            for row in self.listed_postings
        ]
        return select(firsts(jobs, "dedup_key"), *JOB_COLUMNS)

    def harvest_site_stats(self):
        totals = Counter(job["site_ord"] for job in self.harvest_jobs_list_only())
        for site in self.listings:
            endpoint = self.detected.get(site["site_url"], {}).get("url", "")
            status, error = (
                ("success", "") if endpoint else ("failure", "No endpoint detected")
            )
            yield site | dict(
                status=status,
                total_jobs_scraped=totals[site["site_ord"]],
                endpoint_used=endpoint,
                error_message=error,
            )

    def harvest_run_summary(self):
        unique_count = len(self.harvest_jobs_list_only())
        yield dict(
            sites_processed=len(self.listings),
            sites_failed=sum(
                site["site_url"] not in self.detected for site in self.listings
            ),
            postings_collected=len(self.listed_postings),
            duplicates_removed=len(self.listed_postings) - unique_count,
            unique_jobs=unique_count,
        )

    def harvest_resume(self):
        jobs = select(
            self.harvest_jobs({}),
            "dedup_key",
            "site_ord",
            "source_site",
            "job_id",
            "title",
            "location",
            "apply_url",
        )
        totals = Counter(job["site_ord"] for job in jobs)
        return [job | dict(site_total=totals[job["site_ord"]]) for job in jobs]

    @cached_property
    def enriched_postings(self):
        enriched = []
        for row in self.listed_postings:
            job = row | derive_posting_fields(
                self._enriched(row, {}), row["site_url"], row["fetched_at"]
            )
            text = self._winner(row).get("description_text")
            enriched.append(job if text is None else job | dict(description_text=text))
        return enriched

    @cached_property
    def next_crawl(self):
        return Crawl(self.data_dir, "recaptures")

    def harvest_new_jobs(self):
        runs = enumerate((self, self.next_crawl), 1)
        jobs = firsts(
            [
                job | dict(run_no=n)
                for n, crawl in runs
                for job in crawl.enriched_postings
            ],
            "dedup_key",
        )
        fields = set(JOB_FIELDS) - {"description_html"}
        for _, site_jobs in group_rows(
            select(jobs, "dedup_key", "run_no", "site_ord", *fields),
            "run_no",
            "site_ord",
        ):
            yield from (job | dict(site_total=len(site_jobs)) for job in site_jobs)

    def detect_site_changes(self):
        recrawled_sites = {row["site_url"] for row in self.next_crawl.captures}
        new_jobs = {
            (job["site_url"], job["dedup_key"]): job
            for job in reversed(self.next_crawl.enriched_postings)
        }
        for site, old_jobs in group_rows(
            firsts(self.enriched_postings, "site_url", "dedup_key"), "site_url"
        ):
            old_count = len(old_jobs)
            new_count = sum(url == site["site_url"] for url, _ in new_jobs)
            checks = [
                is_found_and_intact(
                    old, new_jobs.get((old["site_url"], old["dedup_key"]))
                )
                for old in old_jobs
            ]
            found_count, intact_count = map(sum, zip(*checks))
            symptoms = {
                None: 2 * intact_count >= old_count,
                "endpoint": new_count == 0,
                "keys": 2 * found_count < new_count and 2 * found_count < old_count,
                "paging": 2 * found_count < old_count,
                "layout": True,
            }
            if site["site_url"] in recrawled_sites:
                counts = dict(
                    jobs_before=old_count,
                    jobs_now=new_count,
                    jobs_found=found_count,
                    jobs_intact=intact_count,
                )
                yield site | counts | dict(
                    symptom=first(filter(symptoms.get, symptoms))
                )

    def repaired_jobs(self, repair):
        """Return a site's deduplicated jobs after applying ``repair``."""
        site = repair["site_url"]
        renames = json.loads(repair["key_renames"])
        jobs = []
        pages, _ = self._walk(
            (site, repair["method"], repair["endpoint"]), repair["pagination_type"]
        )
        for item in (item for page in pages for item in iter_page_items(page)):
            posting = {
                key: value
                for key, value in item["job_json"].items()
                if key not in renames
            }
            posting |= {
                renames[key]: value
                for key, value in item["job_json"].items()
                if key in renames
            }
            row = item | derive_posting_fields(posting, site, item["fetched_at"])
            job = row | derive_posting_fields(
                self._enriched(row, {}), site, item["fetched_at"]
            )
            detail = self._winner(row)
            use_selector = repair["selector"] and detail.get("format") == "html"
            texts = (
                [markup.extract_text_by_selector(detail["body"], repair["selector"])]
                if use_selector
                else []
            )
            texts += [detail.get("description_text"), job["description_text"]]
            jobs.append(
                job
                | dict(
                    description_text=first(text for text in texts if text is not None)
                )
            )
        return firsts(jobs, "dedup_key")

    def _site_loss(self, site):
        """Return the reason, page number and capture ID if a site's list is missing or truncated, otherwise None."""
        if site not in self.detected:
            return dict(page_no=0, reason="no_endpoint", capture_id=None)
        endpoint, (pages, _) = self.detected[site], self.walks[site]
        if (params := next_request(endpoint["pagination_type"], pages)) is None:
            return None
        request = (site, endpoint["method"], endpoint["url"]), frozenset(params.items())
        if (page := self.list_answers.get(request)) is None:
            attempted = any(
                (row["endpoint"], row["request"]) == request
                for row in self.captures
                if row["kind"] == "list"
            )
            return dict(
                page_no=len(pages) + 1,
                reason="fetch_failed" if attempted else "not_fetched",
                capture_id=None,
            )
        loss_reasons = {
            "cursor_loop": any(
                page["capture_id"] == visited["capture_id"] for visited in pages
            ),
            "unreadable_page": not isinstance(page["json"], dict),
            "no_array": page["array_key"] is None,
            "empty_list": not pages,
        }
        reason = first(filter(loss_reasons.get, loss_reasons))
        return reason and dict(
            page_no=len(pages) + 1, reason=reason, capture_id=page["capture_id"]
        )

    def harvest_losses(self):
        jobs = firsts(self.listed_postings, "dedup_key")
        jobs_by_position = {
            (job["site_ord"], job["page_no"], job["item_no"]): job for job in jobs
        }
        for site in self.listings:
            if loss := self._site_loss(site["site_url"]):
                yield site | loss | dict(item_no=0)
            for page in self.walks.get(site["site_url"], [[]])[0]:
                for item_no, item in enumerate(page["json"][page["array_key"]], 1):
                    job = jobs_by_position.get(
                        (site["site_ord"], page["page_no"], item_no)
                    )
                    loss_reasons = dict(
                        not_object=not isinstance(item, dict), duplicate=not job
                    )
                    loss_reasons["no_detail"] = job and not self._winner(job)
                    if reason := first(filter(loss_reasons.get, loss_reasons)):
                        yield site | select([page], "page_no", "capture_id")[0] | dict(
                            item_no=item_no, reason=reason
                        )

    def expire_closed_jobs(self):
        old, new = (
            {job["dedup_key"]: job for job in run.enriched_postings[::-1]}
            for run in (self, self.next_crawl)
        )
        suspect_sites = {
            row["site_url"]
            for row in self.next_crawl.harvest_losses()
            if row["item_no"] == 0
        }
        suspect_sites |= {
            row["site_url"]
            for row in self.detect_site_changes()
            if row["symptom"] not in (None, "layout")
        }
        fields = [name for name in JOB_FIELDS if not name.startswith("description")]
        for job in select((old | new).values(), "dedup_key", *fields):
            if job["dedup_key"] in new:
                yield job | dict(state="open" if job["dedup_key"] in old else "new")
            else:
                yield job | dict(
                    state=(
                        "unconfirmed"
                        if job["source_site"] in suspect_sites
                        else "closed"
                    )
                )

    @cached_property
    def saved_jobs(self):
        archived = sorted(
            table_rows(self.data_dir, "job_archive"), key=lambda row: row["archive_id"]
        )
        return [
            row
            | dict(dedup_key=job_key(row["title"], row["location"], row["source_site"]))
            for row in archived
        ]

    def dedup_canonical_jobs(self):
        return [
            rows[0] | dict(copies=len(rows))
            for _, rows in group_rows(self.saved_jobs, "dedup_key")
        ]

    def publish_current_jobs(self):
        runs = [
            rows
            for _, rows in group_rows(
                sorted(self.saved_jobs, key=lambda row: row["run_date"]), "run_date"
            )
        ]
        for publication_no, rows in enumerate(runs + runs[-1:], 1):
            jobs = [
                row
                | dict(description_text=markup.extract_text(row["description_html"]))
                for row in rows
            ]
            for job in select(firsts(jobs, "dedup_key"), "dedup_key", *JOB_FIELDS):
                yield job | dict(publication_no=publication_no)

    @cached_property
    def streamed_postings(self):
        return [
            item
            for page in self.readable_pages
            if page["array_key"] in ARRAY_KEYS
            for item in iter_page_items(page)
        ]

    def stream_detail_match(self):
        details = {
            tuple(group_key.values()): rows
            for group_key, rows in group_rows(self.details, "site_url", "url")
        }
        for item in self.streamed_postings:
            for detail in details.get((item["site_url"], item.get("link_url")), []):
                if (
                    0
                    <= (detail["fetched_at"] - item["fetched_at"]).total_seconds()
                    <= 3600
                ):
                    ids = dict(
                        list_capture_id=item["capture_id"],
                        detail_capture_id=detail["capture_id"],
                    )
                    yield ids | dict(
                        item_no=item["item_no"],
                        site_url=item["site_url"],
                        url=detail["url"],
                    )
