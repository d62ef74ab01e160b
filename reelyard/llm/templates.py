"""Main-text extraction by inferring each host's page template from token equivalence classes (ExAlg).

Tokens generated by the same part of a template occur equally often on every page, so they share an occurrence vector.
Tokens that share a frequent vector form an equivalence class. A class is valid if its tokens are consistently ordered
and nest properly with the other classes, and the valid classes make up the template. Its container elements define
slots for page-specific content, and the slot with the most prose across a host is the article.

A host may have any number of layouts. Pages with the same layout share a class, even if they are a small fraction of
the host. A page that doesn't use its host's slot falls back to the slot with the most prose on that class's pages.

Occurrence vectors are never materialized. They are compared by hash signatures aggregated in Spark, so no task has to
hold all of a host's pages.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)

from reelyard.llm.markup import TokenKind, ParsedPage, read_page
from reelyard.llm.tasks import Columns, rows_to_columns, map_batches
from reelyard.llm.urls import extract_host
from reelyard.operators.joins import broadcast_if_small, lookup
from reelyard.operators.lineage import materialize_with_metrics, stored

MIN_SUPPORT_PAGES = 3
# A class found on at least this fraction of a host's pages is joined to all of them; a rarer class is joined only to
# the pages that contain it. This does not affect the result.
COMMON_SUPPORT_RATIO = 0.1
# Minimum fraction of a class's pages on which it must be consistently ordered and properly nested.
MIN_AGREEMENT_RATIO = 0.9
ROLE_BYTES = 48
WHOLE_PAGE_SLOT = -1


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page (`page_id`, `url`, `html`) as `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Template boilerplate and content marked up as an aside are removed from the article slot.

    A page with no template, because its URL is null or fewer than three pages share its layout, is treated as its own
    template; the first slot wins a tie for most prose. Null or empty HTML produces empty text. Every row is returned,
    and duplicate pages keep their text. Other columns are ignored, and empty input produces empty output.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    pages = pages.selectExpr("page_id", "string(url)", "string(html)").withColumn(
        "host", extract_host(col("url"))
    )
    pages = with_templates(pages.withColumn("digest", xxhash64("html")))
    texts = map_batches(
        pages, _extract_articles, f"page_id {id_type}, url STRING, text STRING"
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def with_templates(pages: DataFrame) -> DataFrame:
    """Add the `common` and `rare` classes and the host's article `slot` to each page (`host`, `html`, `digest`).

    Each class records the `slot` with the most prose on its own pages. A widely duplicated article also forms a class,
    so `copied_in` lists the slots where the class's fixed prose exceeds the variable prose on its pages. In those
    slots, its text is treated as content rather than boilerplate.
    """
    ddl = "host STRING, digest LONG, tokens ARRAY<LONG>, kinds ARRAY<TINYINT>, prose ARRAY<INT>"
    skeletons = map_batches(
        pages.where("host != '' AND html != ''")["host", "digest", "html"],
        _extract_skeletons,
        ddl,
    )
    skeletons = stored(skeletons.withColumn("page", monotonically_increasing_id()))
    class_key = ["host", "signature"]
    classes = stored(_find_frequent_classes(skeletons))
    # A page contains either all of a class's tokens or none, so joining on one token finds the class's pages.
    probe_tokens = classes.where("NOT is_common").selectExpr(
        *class_key, "members[0].token AS token"
    )
    tokens = skeletons.select(
        "host", "digest", explode(array_distinct("tokens")).alias("token")
    )
    rare_class_pages = stored(
        tokens.join(_broadcast_classes_if_small(probe_tokens), ["host", "token"])
        .select(*class_key, "digest")
        .distinct()
    )

    def with_classes(df: DataFrame, classes_df: DataFrame) -> DataFrame:
        class_list = collect_list(struct(*classes_df.drop("host", "is_common").columns))
        common = (
            classes_df.where("is_common")
            .groupBy("host")
            .agg(class_list.alias("common"))
        )
        rare = (
            rare_class_pages.join(classes_df, class_key)
            .groupBy("host", "digest")
            .agg(class_list.alias("rare"))
        )
        df = df.join(_broadcast_classes_if_small(common, "common"), "host", "left")
        return df.join(
            _broadcast_classes_if_small(rare, "rare"), ["host", "digest"], "left"
        )

    has_classes = "common IS NOT NULL OR rare IS NOT NULL"
    valid_classes = stored(
        classes.join(
            _find_valid_classes(with_classes(skeletons, classes).where(has_classes)),
            class_key,
            "left_semi",
        )
    )

    ddl = "host STRING, slot LONG, signature LONG, varying LONG, fixed LONG"
    top_slots = stored(
        map_batches(
            with_classes(skeletons, valid_classes).where(has_classes),
            _compute_slot_weights,
            ddl,
        )
        .groupBy(*class_key, "slot")
        .agg(F.sum("varying").alias("varying"), F.sum("fixed").alias("fixed"))
        .groupBy(*class_key)
        .agg(
            F.max(struct("varying", "fixed", "slot"))["slot"].alias("slot"),
            expr(
                "collect_list(slot) FILTER (WHERE signature IS NOT NULL AND fixed > varying) AS copied_in"
            ),
        )
    )
    host_slots = top_slots.where("signature IS NULL").select("host", "slot")
    return with_classes(
        pages.join(_broadcast_classes_if_small(host_slots), "host", "left"),
        valid_classes.join(top_slots, class_key),
    )


def _find_frequent_classes(skeletons: DataFrame) -> DataFrame:
    """Return the `members` and `support` (page count) of each frequent class with a tag and at least one other token.

    A `steady` token has the same count on every page that contains it. Each of its occurrences has a distinct role,
    so it is grouped as if it occurred once.
    """
    occurrences = (
        skeletons.select("host", "page", inline(arrays_zip("tokens", "kinds")))
        .groupBy("host", "page", col("tokens").alias("token"))
        .agg(F.count("*").alias("times"), F.min("kinds").alias("kind"))
    )
    has_constant_count = F.min("times") == F.max("times")
    presence_hash, vector_hash = (
        bit_xor(xxhash64("page", count))
        for count in (lit(1).cast("bigint"), col("times"))
    )
    token_stats = occurrences.groupBy("host", "token").agg(
        F.count("*").alias("support"),
        F.min("kind").alias("kind"),
        has_constant_count.alias("steady"),
        when(has_constant_count, presence_hash)
        .otherwise(vector_hash)
        .alias("signature"),
    )
    page_counts = skeletons.groupBy("host").agg(F.count("*").alias("pages"))
    classes = (
        token_stats.where(col("support") >= MIN_SUPPORT_PAGES)
        .groupBy("host", "signature", "support")
        .agg(
            collect_list(struct("token", "steady")).alias("members"),
            F.min("kind").alias("kind"),
        )
        .where(f"size(members) > 1 AND kind < {TokenKind.TEXT}")
    )
    is_common = col("support") >= COMMON_SUPPORT_RATIO * col("pages")
    return (
        lookup(classes, page_counts, "host")
        .withColumn("is_common", is_common)
        .drop("kind", "pages")
    )


def _find_valid_classes(skeletons: DataFrame) -> DataFrame:
    return (
        map_batches(
            skeletons,
            _extract_class_orderings,
            "host STRING, signature LONG, ordering LONG",
        )
        .groupBy("host", "signature", "ordering")
        .count()
        .groupBy("host", "signature")
        .agg(
            (
                F.max(when(col("ordering").isNotNull(), col("count"))) / F.sum("count")
            ).alias("agreement")
        )
        .where(col("agreement") >= MIN_AGREEMENT_RATIO)
    )


def _broadcast_classes_if_small(df: DataFrame, classes: str | None = None) -> DataFrame:
    num_roles = (
        expr(f"aggregate({classes}, 0, (sum, class) -> sum + size(class.members))")
        if classes
        else 0
    )
    estimated_bytes = coalesce(
        F.sum(octet_length("host") + num_roles * ROLE_BYTES), lit(0)
    )
    df, metrics = materialize_with_metrics(
        df, row_count=F.count("*"), text_bytes=estimated_bytes
    )
    return broadcast_if_small(df, **metrics)


class _TokenRole(NamedTuple):
    signature: int
    steady: bool


class _EquivalenceClass(NamedTuple):
    signature: int
    support: int
    members: list[dict]
    slot: int | None = None
    copied_in: Sequence[int] = ()


Template = dict[int, _TokenRole]


@dataclass(frozen=True)
class _SlotSpan:
    """One occurrence of a slot, covering tokens [`start`, `end`). `own` indexes the text outside any nested slot."""

    slot: int
    in_template: bool
    start: int
    end: int
    own: list[int]
    outer_start: int | None


def _iter_slot_spans(page: ParsedPage, template: Template) -> Iterator[_SlotSpan]:
    """Yield a page's nested slot spans. Containers with a variable repeat count belong to the enclosing slot."""
    token_counts = Counter(page.tokens)
    ordinals = Counter()
    stack = [(WHOLE_PAGE_SLOT, True, 0, [])]
    opened_slot = []
    for pos, (token, kind) in enumerate(zip(page.tokens, page.kinds)):
        if kind >= TokenKind.TEXT:
            stack[-1][3].append(pos)
        elif kind < TokenKind.BOX_END:
            opened_slot.append(
                template[token].steady
                if token in template
                else token_counts[token] == 1
            )
            # Containers with the same name share a slot; unnamed ones are distinguished by their ordinal.
            ordinals[token] += kind == TokenKind.BARE_BOX
            if opened_slot[-1]:
                stack.append((token + ordinals[token], token in template, pos, []))
        elif kind == TokenKind.BOX_END and opened_slot.pop():
            slot, in_template, start, text_positions = stack.pop()
            yield _SlotSpan(
                slot,
                in_template,
                start,
                pos,
                text_positions,
                stack[-1][2] if len(stack) > 1 else None,
            )
    yield _SlotSpan(WHOLE_PAGE_SLOT, True, 0, len(page.tokens), stack[0][3], None)


def _hash_class_orderings(
    page: ParsedPage, template: Template
) -> dict[int, int | None]:
    """Map each class on the page to a hash of its token order, or None if inconsistently ordered or improperly nested."""
    tokens_by_role = defaultdict(list)
    template_tokens = [
        (template[token], token) for token in page.tokens if token in template
    ]
    for role, token in template_tokens:
        tokens_by_role[role].append(token)
    periods = {
        role: len(tokens) if role.steady else len(set(tokens))
        for role, tokens in tokens_by_role.items()
    }
    orders = {role: tokens[: periods[role]] for role, tokens in tokens_by_role.items()}
    valid_roles = {
        role
        for role, tokens in tokens_by_role.items()
        if tokens == orders[role] * (len(tokens) // periods[role])
    }

    open_roles, role_counts = [], Counter()
    for role, _ in template_tokens:
        if role in valid_roles:
            if role_counts[role] % periods[role] == 0:
                open_roles.append(role)
            while open_roles[-1] != role:
                valid_roles.remove(open_roles.pop())
            role_counts[role] += 1
            if role_counts[role] % periods[role] == 0:
                open_roles.pop()
    return {
        role.signature: hash(tuple(order)) if role in valid_roles else None
        for role, order in orders.items()
    }


def _select_article_spans(
    page: ParsedPage, template: Template, candidate_slots: list[int | None]
) -> list[_SlotSpan]:
    """Return the spans of the first candidate slot that has content.

    Falls back to the first candidate present on the page, then to the page's slot with the most variable prose.
    """

    def count_variable_chars(positions: Iterable[int]) -> int:
        return sum(
            page.prose[pos] for pos in positions if page.tokens[pos] not in template
        )

    def has_content(slot_spans: list[_SlotSpan]) -> bool:
        if any(count_variable_chars(span.own) for span in slot_spans):
            return True
        # Entirely fixed prose is a duplicated article; prose that varies only in nested slots belongs to another layout.
        prose_positions = [
            pos
            for span in slot_spans
            for pos in range(span.start, span.end)
            if page.prose[pos]
        ]
        return bool(prose_positions) and not count_variable_chars(prose_positions)

    spans = sorted(_iter_slot_spans(page, template), key=lambda span: span.start)
    spans_by_slot = defaultdict(list)
    for span in spans:
        spans_by_slot[span.slot if span.in_template else None].append(span)
    candidate_slots = [
        slot for slot in dict.fromkeys(candidate_slots) if slot in spans_by_slot
    ]
    slot = max(
        candidate_slots, key=lambda slot: has_content(spans_by_slot[slot]), default=None
    )
    if slot is None:
        slot = max(spans, key=lambda span: count_variable_chars(span.own)).slot
    return [span for span in spans if span.slot == slot]


def _extract_article(
    page: ParsedPage, classes: list[_EquivalenceClass], host_slot: int | None
) -> str:
    classes = sorted(
        _filter_classes_on_page(page, classes),
        key=lambda eq_class: (-eq_class.support, eq_class.signature),
    )
    spans = _select_article_spans(
        page,
        _build_template(classes),
        [host_slot, *(eq_class.slot for eq_class in classes)],
    )
    boilerplate = _build_template(
        eq_class for eq_class in classes if spans[0].slot not in eq_class.copied_in
    )
    prose_tokens = {
        page.tokens[pos]
        for span in spans
        for pos in range(span.start, span.end)
        if page.prose[pos]
    }
    if prose_tokens <= boilerplate.keys():
        # All prose matched the template, so any beyond the layout's own text is a duplicated article in its own container.
        container_supports = (
            eq_class.support
            for eq_class in classes
            if page.tokens[spans[0].start] in _build_template([eq_class])
        )
        layout_support = next(container_supports, 0)
        boilerplate = boilerplate.keys() & _build_template(
            eq_class for eq_class in classes if eq_class.support >= layout_support
        )

    def find_content(start: int, end: int) -> list[int]:
        text_positions = (
            pos
            for pos in range(start, end)
            if page.kinds[pos] in (TokenKind.TEXT, TokenKind.HEADLINE)
        )
        return [pos for pos in text_positions if page.tokens[pos] not in boilerplate]

    positions, first_span = [
        pos for span in spans for pos in find_content(span.start, span.end)
    ], spans[0]
    headlines = [
        pos
        for pos in find_content(0, first_span.start)
        if page.kinds[pos] == TokenKind.HEADLINE
    ]
    if (
        positions
        and headlines
        and all(page.kinds[pos] != TokenKind.HEADLINE for pos in positions)
    ):
        # If the headline and body share a container, include the text between them, such as a lead paragraph.
        shares_container = (
            first_span.outer_start is not None
            and headlines[-1] > first_span.outer_start
        )
        positions = (
            find_content(headlines[-1], first_span.start)
            if shares_container
            else headlines[-1:]
        ) + positions
    return "\n".join(page.texts[pos] for pos in positions)


def _iter_classes(batch: pa.RecordBatch) -> Iterator[list[_EquivalenceClass]]:
    common_by_host = {}
    for host, common, rare in zip(
        batch["host"].to_pylist(), batch["common"], batch["rare"]
    ):
        if host not in common_by_host:
            common_by_host[host] = [
                _EquivalenceClass(**fields) for fields in common.as_py() or ()
            ]
        yield common_by_host[host] + [
            _EquivalenceClass(**fields) for fields in rare.as_py() or ()
        ]


def _filter_classes_on_page(
    page: ParsedPage, classes: list[_EquivalenceClass]
) -> list[_EquivalenceClass]:
    tokens = set(page.tokens)
    return [eq_class for eq_class in classes if eq_class.members[0]["token"] in tokens]


def _build_template(classes: Iterable[_EquivalenceClass]) -> Template:
    return {
        member["token"]: _TokenRole(eq_class.signature, member["steady"])
        for eq_class in classes
        for member in eq_class.members
    }


def _iter_stored_pages(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, ParsedPage, Template]]:
    columns = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("tokens", "kinds", "prose")
    )
    pages = (
        ParsedPage(tokens.tolist(), kinds.tolist(), prose.tolist())
        for tokens, kinds, prose in zip(*columns)
    )
    for host, page, classes in zip(
        batch["host"].to_pylist(), pages, _iter_classes(batch)
    ):
        yield host, page, _build_template(_filter_classes_on_page(page, classes))


def _extract_skeletons(batch: pa.RecordBatch) -> Columns:
    pages = zip(
        batch["host"].to_pylist(),
        batch["digest"].to_pylist(),
        map(read_page, batch["html"].to_pylist()),
    )
    return rows_to_columns(
        (host, digest, page.tokens, page.kinds, page.prose)
        for host, digest, page in pages
    )


def _extract_class_orderings(batch: pa.RecordBatch) -> Columns:
    return rows_to_columns(
        (host, *entry)
        for host, page, template in _iter_stored_pages(batch)
        for entry in _hash_class_orderings(page, template).items()
    )


def _compute_slot_weights(batch: pa.RecordBatch) -> Columns:
    """Count prose characters per host, slot and class: variable prose on the class's pages, and its own fixed prose.

    A null slot groups all containers outside the template, and a null signature is the rollup over all classes.
    """
    variable_chars, fixed_chars = Counter(), Counter()
    for host, page, template in _iter_stored_pages(batch):
        if not template:
            continue
        prose_chars = Counter()
        for span in _iter_slot_spans(page, template):
            for pos in span.own:
                role = template.get(page.tokens[pos])
                prose_chars[
                    span.slot if span.in_template else None,
                    role.signature if role else None,
                ] += page.prose[pos]
        signatures = {None, *(role.signature for role in template.values())}
        for slot, signature in product(
            [slot for slot, signature in prose_chars if signature is None], signatures
        ):
            variable_chars[host, slot, signature] += prose_chars[slot, None]
        for (slot, signature), num_chars in prose_chars.items():
            if signature is not None:
                fixed_chars[host, slot, signature] += num_chars
                fixed_chars[host, slot, None] += num_chars
    return rows_to_columns(
        (*key, variable_chars[key], fixed_chars[key])
        for key in variable_chars + fixed_chars
    )


def _extract_articles(batch: pa.RecordBatch) -> Columns:
    pages = map(read_page, batch["html"].to_pylist())
    return (
        batch["page_id"],
        batch["url"],
        list(
            map(
                _extract_article, pages, _iter_classes(batch), batch["slot"].to_pylist()
            )
        ),
    )
