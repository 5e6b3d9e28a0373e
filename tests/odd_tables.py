"""Small tables full of awkward rows. All sites, postings and broken texts here are made up for the tests."""

import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from jobglean import schemas
from jobglean.operators import adverts, listing
from jobglean.operators.discovery import TEMPLATES
from jobglean.operators.enrichment import DETAIL_PATHS, LINK_KEYS
from jobglean.operators.normalization import FIELD_ALIASES
from tests.brute_force.values import resolve_url

START = dt.datetime(2024, 3, 10, 1, tzinfo=dt.UTC)
NO_BREAK = "\N{NO-BREAK SPACE}"
ROCKET = "\N{ROCKET}"

TITLES = [
    "Cook",
    " cook ",
    f"{NO_BREAK}COOK\t",
    "Café Lead",
    "CAFÉ LEAD",
    "a|b",
    "a",
    "",
    " ",
    f"Pilot {ROCKET}",
    'A "B" \\',
]
PLACES = ["Oslo", "oslo ", "b|c", "c", "Remote", "Ünye", "", "ゼルモク市"]
IDS = ["1", "2", "3", "0", " 4 ", "R:5", "a/b", "../role/1", "x/../2", "6?x=1", "1.10"]
LINKS = [
    "/job/1",
    "//cdn.example/x",
    "../role/1",
    "./view?job=2",
    "?id=3",
    "#top",
    "/",
    "mailto:a@b.example",
    "a/./b/..",
]
LINKS += [
    "https://other.example/j/1",
    "HTTPX://Up.Example:8080/a",
    "host.example/path",
    "",
]
DATES = (
    "2024-01-15|2024-1-5t8:3:0z|2024-01-15T08:30:00.123456Z|2024-01-15T08:30:00.1234567|2024-01-15 24:00:00|"
    "2024-02-30|0000-01-01|0001-01-01|01/02/2024|13/02/2024|02/13/2024|2/30/2024|5/5/2024|15-01-2024|2024/1/5|"
    "JANUARY  15, 2024|May 1, 2024|Sept 1, 2024|31 Feb 2024|9 march 2024|20240115|20241315|1705276800000|1.7e9|1e30|"
    "-1|.5|5d|NaN|2weeks ago|3 Days Ago, edited|1 year ago|99999999 days ago|30+ days ago|Posted 2 days ago|"
    "posted today|Today|yesterday|31.01.2024|31.02.2024|2024-01-15T23:30:00-07:00|2024-01-15T01:00:00+09:30|"
).split("|")
MARKUP = [
    "plain  &amp; text ",
    "<p>a &amp;amp; b&nbsp;&euro;&#x20AC;&#128; Q&A &copy 2024 &notit; &bogus; &#x1F680;</p>",
    "<b>W</b>ork <a title=\"a > b\" href='x>'>here</a> 1 < 2 > 0",
    "<!doctype html><STYLE>p{}</STYLE><!-- <p>no</p> --><script>if(a<b){'</p>'}</script>kept<br/>",
    "<UL><LI>one<LI>two</UL></span><P>open",
    "a > b",
    "",
]
EDGE_CASE_JSON = [
    "null",
    "0",
    "-0",
    "0.0",
    "1.10",
    "1E3",
    "7",
    "true",
    "false",
    '""',
    '"0"',
    '"[]"',
    '"false"',
    "[]",
    "{}",
]
EDGE_CASE_JSON += [
    "[null]",
    '{"b": 1.50, "a": ["#x", " y", "q\\" \\\\"]}',
    json.dumps({"town": f"é {ROCKET}"}),
]
MALFORMED_JSON = [
    None,
    "",
    " \n",
    "{'id': 1}",
    '{"id": 1} x',
    '{"id": 1},',
    '{"id": 1}{"id": 2}',
    '{"id": 01}',
    '{"id": NaN}',
]
MALFORMED_JSON += [
    '{"id": "cut',
    '{"id": 1, "x": [1, }',
    '{"id": 1}, "end": null',
    '[{"id": 1}]',
    '"text"',
    "null",
    "0.0",
    "{}",
]
SCRIPTS = [
    'window.__PORTAL_CONFIG__ = {"api": "/api/v1/jobs", "apiUrl": 5, "pageSize": " 25 ", "limit": 7.5};',
    'var portalConfig = {"endpoint": "", "limit": true};',
    'Portal.Config={"pageSize": 3, "limit": 99999999999999999999};',
    "const  portalConfig = {apiUrl: '/careers/api/jobs', page_size: 20}; pageSize = 5",
    'window.portalConfig = {"theme": "dark"};',
    'init({apiEndpoint: "https://x.example/API/jobs/search", baseUrl : "jobs"}); itemsPerPage=9; pageSize:1',
    'show({"pageSize": 25}); if (a < b) note("</div>&amp;")',
    "pageSize = 99999999999999999999",
    " ",
    "",
]
ELEMENTS = [
    '<div class="job-description">{}</div>',
    "<DIV ID='details'><div>{}</div>more</DIV>",
    "<article>{}",
    "<section><p class=description>{}</section>",
    '<main><div class="contents">{}</div></main>',
    '<div class="wide content">{}</div>',
    '<!-- <div class="description">{} -->',
    '<img class="detail">{}',
    '<script>"<a href=apply>"</script>{}',
    '<a class="apply" href="">{}</a>',
    '<A HREF="/Apply/1">{}</A>',
    "<a id='apply-link' href='?step=1&amp;job=2'>{}</a>",
    '<button onclick="apply()" data-href="../f">{}</button>',
    '<span class="x apply-btn" data-href="//forms.example/1">{}</span>',
    '<i id="apply" href=go>{}</i>',
    '<a href="/application-tips">{}</a>',
    '<p class="Description" data-tip="a > b">{}</p>',
]


class RandomRowGenerator(random.Random):
    """Draws rows at random from small pools, so that they collide in every way."""

    def __init__(self, seed):
        super().__init__(seed)
        hosts = [f"https://s{number}.example" for number in range(45)]
        self.sites = [
            host + self.choice(["", "/", "/careers", "/en/jobs//"]) for host in hosts
        ]
        self.sites += [site.replace("example", "EXAMPLE") for site in self.sites[:12]]
        self.captures = []

    def some(self, pool, most):
        return self.choices(pool, k=self.randint(0, most))

    def time(self):
        return START + dt.timedelta(
            minutes=self.choice([0, 1, 2, 30, 60, 61, 150, 1400]),
            microseconds=self.randrange(2),
        )

    def value(self, texts):
        if self.random() < 0.2:
            return self.choice(EDGE_CASE_JSON)
        return json.dumps(self.choice(texts), ensure_ascii=self.random() < 0.5)

    def object(self, members):
        comma = self.choice([",", ", ", " ,\n"])
        return (
            "{"
            + comma.join(
                f'"{key}":{self.choice(["", " "])}{value}' for key, value in members
            )
            + "}"
        )

    def posting(self):
        pools = dict(
            zip(FIELD_ALIASES.values(), [IDS, TITLES, PLACES, LINKS, MARKUP, DATES])
        )
        pools |= {LINK_KEYS: LINKS, ("site", "source_site", "Title", "x y", ""): LINKS}
        keys = [
            (key, texts)
            for keys, texts in pools.items()
            for key in self.some(keys + keys[:1] * 9, 2)
        ]
        return self.object(
            (key, self.value(texts)) for key, texts in self.sample(keys, len(keys))
        )

    def capture(self, site, kind, method, url, make_body, params=None):
        for _ in range(self.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 2, 6])):
            self.captures.append(
                dict(
                    capture_id=3 * len(self.captures),
                    site_url=site,
                    kind=kind if self.random() < 0.99 else kind.upper(),
                    method=method,
                    url=url,
                    params=params
                    and self.sample(list(params.items()), len(params))
                    or self.choice([None, []]),
                    seq=self.randrange(4),
                    status=self.choice(
                        [200] * 25 + [204, 299, 300, 404, 429, 503, 999, None]
                    ),
                    content_type=self.choice(
                        ["application/json"] * 6
                        + ["x; Application/JSON", "text/html", None]
                    ),
                    body=(
                        make_body()
                        if self.random() < 0.93
                        else self.choice(MALFORMED_JSON)
                    ),
                    fetched_at=self.time(),
                )
            )

    def home(self):
        forms = [
            "<script>{}</script>",
            '<SCRIPT data-x="a>b">{}</SCRIPT >',
            "<!-- <script>{}</script> -->",
        ]
        return "<html>" + "".join(
            self.choice(forms).format(script) for script in self.some(SCRIPTS, 5)
        )

    def page(self, array_key, signals, sizes=(0, 1, 2, 3, 3, 4, 5, 6)):
        items = [
            self.posting() if self.random() < 0.9 else self.choice(EDGE_CASE_JSON)
            for _ in range(self.choice(sizes))
        ]
        extras = self.some(
            [
                ("facets", '[{"n": 1}]'),
                ("jobs", "null"),
                ("data", '"[{}]"'),
                ("notes", "[1, {}]"),
            ],
            2,
        )
        return self.object([*extras, (array_key, f"[{', '.join(items)}]"), *signals])

    def endpoint(self, site, method, url):
        key = self.choice([*listing.ARRAY_KEYS[:3], "vacancies", "open roles"])
        word = self.choice(["page", "Limit", "cursor", "continuation", "none"])
        extras = [
            ("total", self.value(["3"])),
            ("totalCount", "12"),
            ("valid", "1"),
            ("a", '{"b": [{"ID": {"title": 1}}]}'),
        ]
        self.capture(
            site,
            "probe",
            method,
            url,
            lambda: self.object([(key, "[]"), (word, "1"), *self.some(extras, 3)]),
        )

        def add(params, make_body):
            self.capture(site, "list", method, url, make_body, params)

        add(None, lambda: self.page(key, []))
        signals = [
            (name, self.value(["3", "x"]))
            for name in ("hasMore", "has_more", "nextPage", "totalPages", "total_pages")
        ]
        stuck = self.random() < 0.2 and self.page(key, [])
        for page in ["1", "2", "3", "4", "0", "02", "x", "33", "65"]:
            add(
                dict(page=page, pageSize="50"),
                lambda: stuck or self.page(key, self.some(signals, 1)),
            )
        for offset in ["0", "50", "100", "25"] if word == "Limit" else []:
            add(
                dict(offset=offset, limit="50"),
                lambda: self.page(key, [], sizes=(49, 50, 50, 51)),
            )
        cursors = [None, "a", "7", "1.10", '{"k":[1]}']
        for cursor, following in zip(
            cursors,
            ['"a"', "7", "1.10", '{"k": [1]}', self.choice(['"a"', '"z"', "0"])],
        ):
            params = dict(pageSize="50") | (dict(cursor=cursor) if cursor else {})
            add(
                params,
                lambda: self.page(
                    key,
                    [
                        ("nextCursor", '""'),
                        (self.choice(listing.CURSOR_KEYS), following),
                    ],
                ),
            )

    def advert(self):
        if self.random() < 0.6:
            return "".join(
                element.format(self.choice(MARKUP))
                for element in self.some(ELEMENTS, 5)
            )
        body = "null"
        for _ in range(self.randint(1, 6)):
            members = [
                (key, self.value(MARKUP))
                for key in self.some(adverts.DESCRIPTION_KEYS, 1)
            ]
            body = self.object(
                [
                    *members,
                    ("data", body),
                    *(
                        (key, self.value(LINKS))
                        for key in self.some(adverts.APPLY_KEYS, 2)
                    ),
                ]
            )
        return body

    def crawl(self):
        for site in self.sites[1:]:
            self.capture(
                site,
                "home",
                "GET",
                self.choice([site, "ftp://elsewhere.example"]),
                self.home,
            )
            for method, path in self.sample(TEMPLATES, 2):
                self.endpoint(site, method, "/".join(site.split("/")[:3]) + path)
            for link in self.some(LINKS, 5) + [
                self.choice(DETAIL_PATHS) + job_id for job_id in self.some(IDS, 14)
            ]:
                self.capture(
                    site, "detail", "GET", resolve_url(site, link), self.advert
                )
        return self.captures + self.sample(self.captures, 200)

    def raw_posting(self, number):
        return dict(
            posting_id=5 * number,
            batch_no=self.choice([1, 2, 7]),
            site_url=self.choice([*self.sites, *self.sites[1:2] * 25, None, ""]),
            payload=(
                self.posting() if self.random() < 0.9 else self.choice(MALFORMED_JSON)
            ),
            fetched_at=self.time(),
        )

    def archived_job(self, number):
        variant = self.randrange(40) if self.random() < 0.3 else 0
        return dict(
            archive_id=2**40 - 7 * number,
            run_date=dt.date(2024, 1, self.choice([1, 8, 15, 22, 29])),
            source_site=self.choice(self.sites + self.sites[1:2] * 25),
            job_id=self.choice([None, "", str(variant), str(self.randrange(200))]),
            title=self.choice([None, *TITLES]),
            location=self.choice([None, *PLACES]) if variant else "Oslo",
            apply_url=(
                self.choice(["", "/apply", f"https://hire.example/{variant}"])
                if variant
                else None
            ),
            description_html=self.choice(MARKUP) if variant else None,
            date_posted=(
                self.choice(
                    [dt.date(1970, 1, 1), dt.date(2023, 12, 31), dt.date(9999, 1, 1)]
                )
                if variant
                else None
            ),
        )

    def log_entry(self, number):
        moment = self.time().replace(tzinfo=None).isoformat()
        return dict(
            entry_no=3 * number,
            site_url=self.choice(
                [*self.sites[:12], *self.sites[1:2] * 9, "#x", "site_url", "", None]
            ),
            logged_at=self.choice(
                [moment] * 20
                + ["2024-02-30T00:00:00", "2024-01-01T24:00:00", "2024-01-01", None]
            ),
            status=self.choice(["success"] * 6 + ["failure"] * 4 + ["Success", None]),
            total_jobs_scraped=self.choice(
                ["0", "1", "3", "6", "007", "20", "20", "-1", "1234567890", "5\n", None]
            ),
            endpoint_used=self.choice(
                [
                    "",
                    None,
                    "https://s1.example/api/jobs",
                    "https://s2.example/api/v1/jobs",
                ]
            ),
            error_message=self.choice(
                [
                    None,
                    "",
                    "No endpoint detected",
                    ' a, "b"\\\n',
                    "c\r\nd\re",
                    '""',
                    "\\",
                    "é",
                ]
            ),
        )


def make_tables(seed):
    maker = RandomRowGenerator(seed)
    lines = (
        maker.sites[:-1]
        + maker.sites[:5]
        + [None, "", " # note", "HTTPS://x.example", "x.example"]
    )
    lines += [f"{NO_BREAK}{maker.sites[3]}\t", "https://x.example  # later"]
    captures = maker.crawl()
    return dict(
        site_lines=[
            dict(line_no=300_000 * n - 10**6, line=line)
            for n, line in enumerate(maker.sample(lines, len(lines)))
        ],
        captures=maker.sample(captures, len(captures)),
        raw_postings=[
            maker.raw_posting(number) for number in maker.sample(range(2000), 2000)
        ],
        job_archive=[maker.archived_job(number) for number in range(900)],
        stats_log=[maker.log_entry(number) for number in range(1200)],
        pages=[
            dict(page_id=n, url=None, html=html)
            for n, html in enumerate([None, "<>a<<b>c<\nd>e<f", *MARKUP])
        ],
        recaptures=[
            row
            | dict(
                body=row["body"]
                and row["body"]
                .replace("Cook", "Chef")
                .replace("description", "summary")
            )
            for row in captures
            if row["capture_id"] % 11
        ],
    )


def arrow_schema(table):
    types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "boolean": pa.bool_(),
        "date": pa.date32(),
        "timestamp": pa.timestamp("us", "UTC"),
        "map": pa.map_(pa.string(), pa.string()),
    }
    columns = (
        column.split()
        for column in schemas.TABLE_SCHEMAS[table]
        .replace("<string, string>", "")
        .split(",")
    )
    return pa.schema({name: types[kind] for name, kind in columns})


def write_rows(path, table, rows):
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)


def write_tables(folder, tables):
    """Write every input table as a folder of three files, so that equal keys meet across tasks.

    Tables that are not given are empty.
    """
    for name in schemas.TABLE_SCHEMAS:
        os.mkdir(f"{folder}/{name}.parquet")
        for part in range(3):
            write_rows(
                f"{folder}/{name}.parquet/{part}.parquet",
                name,
                tables.get(name, [])[part::3],
            )
