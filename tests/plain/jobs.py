"""Expected results for the matching job and all downstream jobs. Each property is named after its job."""

import datetime
import functools
import itertools
import statistics
from collections import Counter

from tests.plain import cleaning
from tests.plain.catalog_files import parse_catalog_files
from tests.plain.rows import (
    connected_components,
    count,
    documents,
    group_rows_by,
    index_rows_by,
    sort_rows_by,
    total,
)
from tests.plain.stages import ReferenceStages, result
from tests.plain.values import (
    parse_date,
    is_blank,
    measures,
    score,
    typed,
    evaluate_cell,
)

ITEM_FIELDS = (
    "product_id",
    "matched_name",
    "original_input",
    "quantity",
    "match_score",
)
NULL_ITEM = dict.fromkeys([*ITEM_FIELDS, "idx", "needs_review", "source", "route"])
SECOND_LOAD_TIME = datetime.datetime(2025, 4, 15, tzinfo=datetime.UTC)


class BruteForceMatcher:
    """Fuzzy matcher that scores a name against every product name in its catalog."""

    def __init__(self, catalog_rows):
        named_rows = sort_rows_by(
            [row for row in catalog_rows if row["name"] is not None], "catalog_pos"
        )
        self.names = group_rows_by(
            [
                rows[0]
                for rows in group_rows_by(named_rows, "catalog_id", "name").values()
            ],
            "catalog_id",
        )
        self.name_of = {
            key: rows[0]["name"]
            for key, rows in group_rows_by(
                named_rows, "catalog_id", "product_id"
            ).items()
        }
        self.ranking = functools.cache(self._ranking)

    def _ranking(self, catalog_id, name):
        scored = [
            (score(name, product["name"]), product)
            for product in self.names.get(catalog_id, [])
        ]
        return (
            sorted((pair for pair in scored if pair[0]), key=lambda pair: -pair[0])
            or scored[:1]
        )

    def match(self, line):
        best_score, product = [
            *self.ranking(line["catalog_id"], line["name"]),
            (0, {}),
        ][0]
        match_score = round(float(best_score / 100), 2)
        return line | dict(
            original_input=line["name"],
            matched_name=product.get("name"),
            product_id=product.get("product_id"),
            catalog_pos=product.get("catalog_pos"),
            score=float(best_score),
            match_score=match_score,
            needs_review=best_score < 80,
            route="review" if match_score <= 0.6 else "matched",
        )


class ReferenceJobs(ReferenceStages):
    def __init__(self, data_dir):
        super().__init__(data_dir)
        self.matcher = BruteForceMatcher(self.catalog_rows)

    @result
    def fuzzy_match(self):
        return map(self.matcher.match, self.type_lines)

    @result
    def route_by_score(self):
        return self.fuzzy_match

    @result
    def attach_matches(self):
        return self.fuzzy_match

    @result
    def flag_low_confidence(self):
        return (item for item in self.fuzzy_match if item["needs_review"])

    @result
    def best_candidate(self):
        lines_by_name = group_rows_by(self.fuzzy_match, "catalog_id", "name")
        return (
            lines[0] | dict(line_count=len(lines))
            for key, lines in lines_by_name.items()
            if None not in key
        )

    @result
    def scale_score(self):
        return (
            rows[0] | dict(name_count=len(rows))
            for rows in group_rows_by(self.best_candidate, "score").values()
        )

    @result
    def lookup_product_id(self):
        rows_by_match = group_rows_by(self.best_candidate, "catalog_id", "matched_name")
        return (
            rows[0] | dict(spelling_count=len(rows))
            for key, rows in rows_by_match.items()
            if None not in key
        )

    def _candidates(self, row, threshold):
        for rank, (similarity, product) in enumerate(
            self.matcher.ranking(row["catalog_id"], row["name"]), 1
        ):
            if similarity > threshold:
                candidate = dict(
                    candidate=product["name"],
                    product_id=product["product_id"],
                    score=float(similarity),
                )
                yield row | dict(candidate, candidate_rank=rank)

    @result
    def score_pairs(self):
        return (
            pair for row in self.best_candidate for pair in self._candidates(row, 60)
        )

    @result
    def review_candidates(self):
        flagged = [row for row in self.best_candidate if row["needs_review"]]
        return (
            pair
            for row in flagged
            for pair in itertools.islice(self._candidates(row, 0), 3)
        )

    @result
    def explain_match_scores(self):
        for pair, row in index_rows_by(
            self.fuzzy_match, "original_input", "matched_name"
        ).items():
            if None not in pair:
                yield row | dict(
                    zip(
                        (
                            "ratio",
                            "partial_ratio",
                            "token_ratio",
                            "partial_token_ratio",
                        ),
                        measures(*pair),
                    )
                )

    def _normal_form(self, name):
        if name is None:
            return None
        name = self.variants["synonym"].get(name.strip(), name.strip())
        normalized = "".join(self.variants["script"].get(c, c) for c in name)
        return "".join(c.lower() if c.isascii() else c for c in normalized)

    @result
    def match_with_variants(self):
        matcher = BruteForceMatcher(
            [
                row | dict(name=self._normal_form(row["name"]))
                for row in self.catalog_rows
            ]
        )
        products = index_rows_by(self.catalog_rows, "catalog_id", "catalog_pos")
        for line in self.raw_lines:
            matched_line = matcher.match(
                line | dict(name=self._normal_form(line["name"]))
            )
            product = products.get(
                (line["catalog_id"], matched_line["catalog_pos"]), {}
            )
            yield matched_line | dict(
                original_input=line["name"], matched_name=product.get("name")
            )

    @result
    def order_totals(self):
        for doc_id, items in group_rows_by(self.fuzzy_match, "doc_id").items():
            load_numbers = [
                1 if item["saved_at"] < SECOND_LOAD_TIME else 2 for item in items
            ]
            yield dict(
                doc_id=doc_id,
                prices=total(items, "price"),
                line_count=len(items),
                item_count=len(items),
                matched_count=count(items, route="matched"),
                review_count=count(items, route="review"),
                flagged_count=count(items, needs_review=True),
                items=[{field: item[field] for field in ITEM_FIELDS} for item in items],
                first_load=min(load_numbers),
                last_load=max(load_numbers),
            )

    @result
    def assemble_orders(self):
        return self.with_header(self.order_totals)

    @result
    def attach_header(self):
        return self.assemble_orders

    @result
    def write_orders_table(self):
        return self.assemble_orders

    @result
    def write_orders_json(self):
        for order in self.assemble_orders:
            upload = self.upload_of.get(order["doc_id"], {})
            path = upload.get("path")
            yield order | dict(
                file_stem=path and path.split("/")[-1].split(".")[0],
                mode=upload.get("mode"),
            )

    @result
    def write_matched_csv(self):
        accepted = [item for item in self.fuzzy_match if item["route"] == "matched"]
        return (
            {column: None if value == "" else value for column, value in item.items()}
            for item in accepted
        )

    @result
    def write_review_queue(self):
        return self.with_header(
            item for item in self.fuzzy_match if item["route"] == "review"
        )

    @result
    def explode_items(self):
        for (_, route), items in group_rows_by(
            self.with_header(self.fuzzy_match), "doc_id", "route"
        ).items():
            list_name = "low_score_items" if route == "review" else "matched_items"
            yield from (
                item | dict(list_name=list_name, list_pos=position)
                for position, item in enumerate(items)
            )

    @result
    def pending_if_unmatched(self):
        for order in self.assemble_orders:
            unmatched = not order["matched_count"]
            status = order["status"]
            yield order | dict(
                header_status=status,
                unmatched=unmatched,
                status="pending" if unmatched else status,
            )

    def _uploaded(self, rows, *modes):
        joined = [(row, self.upload_of.get(row["doc_id"], {})) for row in rows]
        return [
            row | dict(catalog_id=u["catalog_id"], mode=u["mode"])
            for row, u in joined
            if u.get("mode") in modes
        ]

    def _order_rows(self, ocr_rows, lines, mode):
        items_by_doc = group_rows_by(
            map(self.matcher.match, self._uploaded(lines, mode)), "doc_id"
        )
        fields_by_doc = group_rows_by(
            self.header_map if mode == "pdf" else [], "doc_id"
        )
        for doc_id in group_rows_by(self._uploaded(ocr_rows, mode), "doc_id"):
            order = dict(
                cleaning.parse_header(fields_by_doc.get(doc_id, [])),
                doc_id=doc_id,
                prices=total(items_by_doc.get(doc_id, []), "price"),
            )
            yield from (
                item | order | dict(mode=mode)
                for item in items_by_doc.get(doc_id, [NULL_ITEM])
            )

    @result
    def pdf_to_orders(self):
        lines = cleaning.table_lines(
            self.html_table_rows, self.products_of, self.variants["unit"]
        )
        return self._order_rows(self.pages, lines, "pdf")

    @result
    def image_to_orders(self):
        return self._order_rows(self.text_lines, self.clean_text_lines, "img")

    @result
    def process_documents(self):
        return (
            row
            for row in self.pdf_to_orders + self.image_to_orders
            if row["idx"] is not None
        )

    @result
    def stream_order_exports(self):
        for rows in group_rows_by(
            self.pdf_to_orders + self.image_to_orders, "doc_id"
        ).values():
            items = [
                {field: row[field] for field in ITEM_FIELDS}
                for row in rows
                if row["idx"] is not None
            ]
            yield rows[0] | dict(items=items, csv_rows=count(rows, route="matched"))

    @result
    def order_outcomes(self):
        orders = index_rows_by(self.stream_order_exports, "doc_id")
        for upload in self.upload_intake:
            order = orders.get(upload["doc_id"], dict(items=[], csv_rows=0, prices=0.0))
            item_count = len(order["items"])
            review_count = len(order["items"]) - order["csv_rows"]
            row = (
                upload
                | order
                | dict(
                    item_count=item_count,
                    review_count=review_count,
                    notice_count=review_count,
                )
            )
            if upload["reason"] or (
                upload["content"] and upload["doc_id"] not in orders
            ):
                yield row | dict(
                    outcome="refused" if upload["reason"] else "unrecognised",
                    status=None,
                    prices=None,
                )
            elif review_count == item_count:
                yield row | dict(
                    outcome="unmatched" if item_count else "blank",
                    status="pending",
                    notice_count=review_count + 1,
                )
            else:
                yield row | dict(outcome="partial" if review_count else "accepted")

    @result
    def process_documents_by_model(self):
        headers = index_rows_by(self.normalize_header, "doc_id")
        headers |= {
            row["doc_id"]: row
            for row in self.normalize_header_by_model
            if row["reply_id"] is not None
        }
        for row in self._order_rows(
            self.raw_rows, cleaning.with_idx(self.clean_table_lines_by_model), "pdf"
        ):
            yield row | headers.get(row["doc_id"], cleaning.parse_header([]))
        model_doc_ids = {
            row["doc_id"]
            for row in self.extract_json
            if row["task"] == "goods" and row["kind"] == "array"
        }
        lines = [line | dict(source="model") for line in self.clean_text_lines_by_model]
        lines += [
            line | dict(source="unrepaired")
            for line in self.clean_text_lines
            if line["doc_id"] not in model_doc_ids
        ]
        yield from self._order_rows(self.text_lines, lines, "img")

    @result
    def resume_stage(self):
        table_items = group_rows_by(
            map(
                self.matcher.match, self._uploaded(self.clean_table_lines, "pdf", "img")
            ),
            "doc_id",
        )
        items_by_stage = {
            "lines": group_rows_by(self.fuzzy_match, "doc_id"),
            "rows": {
                doc_id: table_items.get(doc_id, [])
                for doc_id in group_rows_by(self.raw_rows, "doc_id")
            },
            "pages": group_rows_by(self.pdf_to_orders, "doc_id"),
            "text": group_rows_by(self.image_to_orders, "doc_id"),
            "none": dict.fromkeys(self.upload_of, ()),
        }
        for upload in self._uploaded(self.upload_intake, "pdf", "img"):
            stage = next(
                stage
                for stage in items_by_stage
                if upload["doc_id"] in items_by_stage[stage]
            )
            items = [
                item
                for item in items_by_stage[stage][upload["doc_id"]]
                if item["idx"] is not None
            ]
            yield upload | dict(
                resumed_from=stage,
                item_count=len(items),
                review_count=count(items, route="review"),
                prices=total(items, "price"),
            )

    @result
    def blank_orders(self):
        for row in self.resume_stage:
            if not row["item_count"]:
                cause = (
                    "nothing_recognised"
                    if row["resumed_from"] == "none"
                    else "no_lines"
                )
                yield row | dict(cause=cause if row["content"] else "empty_file")

    @result
    def stream_review_decisions(self):
        valid_decisions = [
            d
            for d in self.decisions
            if d["verdict"] == "drop"
            or (d["verdict"] == "assign" and d["product_id"] is not None)
        ]
        by_item = group_rows_by(
            sort_rows_by(valid_decisions, "decided_at", "decision_id"), "doc_id", "idx"
        )
        return (rows[-1] | dict(decision_count=len(rows)) for rows in by_item.values())

    @result
    def stream_intake_counts(self):
        dated_uploads = [
            dict(
                upload,
                upload_day=upload["received_at"].date(),
                upload_hour=upload["received_at"].hour,
                outcome=upload["mode"] or upload["reason"],
            )
            for upload in self.upload_intake
        ]
        for rows in group_rows_by(
            dated_uploads, "upload_day", "upload_hour", "outcome"
        ).values():
            yield rows[0] | dict(
                doc_count=len(rows),
                total_bytes=sum(len(row["content"] or b"") for row in rows),
            )

    @result
    def stream_page_assembly(self):
        row_counts = Counter(row["doc_id"] for row in self.html_table_rows)
        for doc_id, pages in group_rows_by(self.pages, "doc_id").items():
            expected_pages = max(
                (
                    page["page_count"]
                    for page in pages
                    if page["page_count"] is not None
                ),
                default=None,
            )
            is_complete = (expected_pages or 0) >= 1 and all(
                count(pages, page_no=n) for n in range(1, expected_pages + 1)
            )
            yield dict(
                doc_id=doc_id,
                pages_seen=len(pages),
                pages_expected=expected_pages,
                complete=is_complete,
                row_count=row_counts[doc_id] if is_complete else None,
            )

    @result
    def apply_review_decisions(self):
        latest_decisions = index_rows_by(self.stream_review_decisions, "doc_id", "idx")
        for item in self.fuzzy_match:
            decision = latest_decisions.get((item["doc_id"], item["idx"]))
            if not decision:
                defaults = (
                    dict(state="open", product_id=None)
                    if item["route"] == "review"
                    else dict(state="auto")
                )
                yield item | dict(defaults, decision_id=None)
            elif decision["verdict"] == "drop":
                yield decision | item | dict(state="dropped", product_id=None)
            else:
                state = (
                    "confirmed"
                    if decision["product_id"] == item["product_id"]
                    else "corrected"
                )
                yield item | {
                    key: value for key, value in decision.items() if value is not None
                } | dict(state=state)

    @result
    def release_reviewed_orders(self):
        for doc_id, items in group_rows_by(
            self.with_header(self.apply_review_decisions), "doc_id"
        ).items():
            open_count = count(items, state="open")
            dropped_count = count(items, state="dropped")
            entries = []
            for item in (
                item for item in items if item["state"] not in ("open", "dropped")
            ):
                entries.append(
                    {
                        key: item[key]
                        for key in ("idx", *ITEM_FIELDS)
                        if key != "match_score"
                    }
                )
                if item["state"] == "corrected":
                    entries[-1]["matched_name"] = self.matcher.name_of.get(
                        (item["catalog_id"], item["product_id"])
                    )
            yield items[0] | dict(
                doc_id=doc_id,
                outcome=(
                    "held"
                    if open_count
                    else "cancelled" if dropped_count == len(items) else "released"
                ),
                prices=total(
                    [item for item in items if item["state"] != "dropped"], "price"
                ),
                open_count=open_count,
                dropped_count=dropped_count,
                items=entries,
            )

    @result
    def assigned(self):
        return (
            item
            for item in self.apply_review_decisions
            if item["state"] in ("confirmed", "corrected")
        )

    @result
    def learn_name_aliases(self):
        for key, items in group_rows_by(
            [item for item in self.assigned if item["needs_review"]],
            "catalog_id",
            "name",
        ).items():
            [(product_id, votes)] = Counter(
                item["product_id"] for item in items
            ).most_common(1)
            if None not in key and votes >= 2 and votes > len(items) / 2:
                yield items[0] | dict(
                    product_id=product_id, votes=votes, total_votes=len(items)
                )

    @result
    def learn_char_confusions(self):
        pair_counts = Counter()
        for item in self.assigned:
            name, correction = item["name"] or "", self.matcher.name_of.get(
                (item["catalog_id"], item["product_id"]), ""
            )
            differences = [pair for pair in zip(name, correction) if pair[0] != pair[1]]
            if len(name) == len(correction) and len(differences) == 1:
                pair_counts.update(differences)
        for (observed, correction), n in pair_counts.items():
            share = n / sum(m for pair, m in pair_counts.items() if pair[0] == observed)
            is_known = correction in (
                self.variants["typo"].get(observed),
                self.variants["script"].get(observed),
            )
            if n >= 2:
                yield dict(
                    seen=observed,
                    meant=correction,
                    item_count=n,
                    share=share,
                    known=is_known,
                )

    @result
    def scan_catalog_xlsx(self):
        return parse_catalog_files(self.catalog_files, ".xlsx")

    @result
    def scan_catalog_csv(self):
        return parse_catalog_files(self.catalog_files, ".csv")

    @result
    def catalog_names(self):
        for (_, name), rows in group_rows_by(
            sort_rows_by(self.catalog_rows, "catalog_pos"), "catalog_id", "name"
        ).items():
            if name is not None:
                yield rows[0] | dict(
                    row_count=len(rows),
                    id_count=len({row["product_id"] for row in rows} - {None}),
                )

    @result
    def catalog_updates(self):
        updates = [
            row
            for row in self.scan_catalog_xlsx + self.scan_catalog_csv
            if row["product_id"] and row["name"]
        ]
        return sort_rows_by(updates, "uploaded_at", "file_id", "catalog_pos")

    @result
    def orders_from_catalog_files(self):
        updates_by_catalog = group_rows_by(self.catalog_updates, "catalog_id")
        for doc_id, lines in group_rows_by(
            self._uploaded(self.type_lines, "pdf", "img"), "doc_id"
        ).items():
            upload = self.upload_of[doc_id]
            prior_updates = [
                u
                for u in updates_by_catalog.get(upload["catalog_id"], [])
                if u["uploaded_at"] <= upload["received_at"]
            ]
            matcher = (
                BruteForceMatcher(list(self._merged(prior_updates)))
                if prior_updates
                else self.matcher
            )
            order = dict(
                file_id=prior_updates[-1]["file_id"] if prior_updates else None,
                prices=total(lines, "price"),
            )
            yield from (matcher.match(line) | order for line in lines)

    @result
    def upsert_catalog(self):
        return self._merged(self.catalog_updates)

    def _merged(self, updates):
        latest_updates = index_rows_by(updates, "catalog_id", "product_id")
        for row in self.catalog_rows:
            name = latest_updates.get((row["catalog_id"], row["product_id"]), row)[
                "name"
            ]
            yield row | dict(
                name=name, change="kept" if name == row["name"] else "renamed"
            )
        new_keys = sorted(
            latest_updates.keys()
            - group_rows_by(self.catalog_rows, "catalog_id", "product_id").keys()
        )
        for catalog_id, rows in group_rows_by(
            map(latest_updates.get, new_keys), "catalog_id"
        ).items():
            max_pos = max(
                (row["catalog_pos"] for row in self.catalogs.get(catalog_id, [])),
                default=0,
            )
            yield from (
                row | dict(catalog_pos=position, change="added")
                for position, row in enumerate(rows, max_pos + 1)
            )

    @result
    def rematch_after_catalog_update(self):
        matcher = BruteForceMatcher(self.upsert_catalog)
        fields = {
            "name": "matched_name",
            "product_id": "product_id",
            "score": "match_score",
        }
        for old in self.best_candidate:
            new = matcher.match(old)
            if any(old[field] != new[field] for field in fields.values()):
                versions = {"old": old, "new": new}
                yield old | {
                    f"{prefix}_{label}": versions[prefix][field]
                    for prefix in versions
                    for label, field in fields.items()
                }

    @result
    def confusable_name_clusters(self):
        for names in self.matcher.names.values():
            similar_pairs = [
                pair
                for pair in itertools.combinations(names, 2)
                if score(pair[0]["name"], pair[1]["name"]) >= 80
            ]
            clusters = connected_components(
                group_rows_by(names, "catalog_pos"),
                [(a["catalog_pos"], b["catalog_pos"]) for a, b in similar_pairs],
            )
            for row in names:
                cluster = clusters[row["catalog_pos"]]
                yield row | dict(cluster_pos=min(cluster), cluster_size=len(cluster))

    @result
    def synonym_groups(self):
        edges = list(self.variants["synonym"].items())
        names = {row["name"] for row in self.catalog_rows} | set(
            itertools.chain(*edges)
        )
        for (_, product_id), rows in group_rows_by(
            self.catalog_rows, "catalog_id", "product_id"
        ).items():
            if product_id is not None:
                edges += itertools.combinations({row["name"] for row in rows}, 2)
        groups = connected_components(
            itertools.filterfalse(is_blank, names),
            [edge for edge in edges if not any(map(is_blank, edge))],
        )
        return (
            dict(name=name, group_name=min(group), group_size=len(group))
            for name, group in groups.items()
        )

    @result
    def product_demand(self):
        items = self.with_header(
            item
            for item in self.apply_review_decisions
            if item["product_id"] is not None
        )
        for item in items:
            day = parse_date(item["order_date"])
            item["week_start"] = day and day - datetime.timedelta(day.weekday())
            item["unit"] = self.variants["unit"].get(item["unit"], item["unit"])
        for rows in group_rows_by(
            items, "catalog_id", "product_id", "unit", "week_start"
        ).values():
            yield rows[0] | dict(
                quantity=total(rows, "quantity"),
                amount=total(rows, "price"),
                order_count=documents(rows),
            )

    @result
    def customer_order_summary(self):
        order_dates = [
            (order, parse_date(order["order_date"]))
            for order in self.pending_if_unmatched
        ]
        dated_orders = [
            order | dict(month_start=day and day.replace(day=1))
            for order, day in order_dates
        ]
        for orders in group_rows_by(
            dated_orders, "customer_name", "month_start"
        ).values():
            pending = [order for order in orders if order["status"] == "pending"]
            yield orders[0] | dict(
                order_count=len(orders),
                amount=total(orders, "prices"),
                pending_orders=len(pending),
                pending_amount=total(pending, "prices"),
                review_items=int(total(orders, "review_count")),
            )

    @result
    def match_quality_report(self):
        for catalog_id, items in group_rows_by(self.fuzzy_match, "catalog_id").items():
            yield dict(
                catalog_id=catalog_id,
                line_count=len(items),
                exact_lines=count(items, score=100),
                review_lines=count(items, route="review"),
                doubtful_accepted=count(items, route="matched", needs_review=True),
                accepted_without_id=count(items, route="matched", product_id=None),
                mean_score=total(items, "match_score") / len(items),
            )

    @result
    def threshold_sweep(self):
        for threshold in range(0, 101, 5):
            reviewed = [
                item
                for item in self.apply_review_decisions
                if round(item["match_score"] * 100) <= threshold
            ]
            accepted = [
                item
                for item in self.apply_review_decisions
                if round(item["match_score"] * 100) > threshold
            ]
            yield dict(
                threshold_pct=threshold,
                review_items=len(reviewed),
                review_orders=documents(reviewed),
                wrong_accepted=count(accepted, state="corrected")
                + count(accepted, state="dropped"),
                right_reviewed=count(reviewed, state="confirmed"),
            )

    @result
    def top_unmatched_names(self):
        items = [
            item
            for item in self.write_review_queue
            if item["catalog_id"] is not None and not is_blank(item["name"])
        ]
        by_name = group_rows_by(items, "catalog_id", "name").values()
        name_stats = [
            rows[0] | dict(order_count=documents(rows), line_count=len(rows))
            for rows in by_name
        ]
        name_stats.sort(
            key=lambda row: (-row["order_count"], -row["line_count"], row["name"])
        )
        for rows in group_rows_by(name_stats, "catalog_id").values():
            yield from (
                row | dict(name_rank=rank) for rank, row in enumerate(rows[:10], 1)
            )

    @result
    def code_name_conflicts(self):
        catalog_lookup = group_rows_by(self.catalog_rows, "catalog_id", "product_id")
        for item in self.fuzzy_match:
            key = item["catalog_id"], item["code"]
            if (
                item["route"] == "matched"
                and key in catalog_lookup
                and item["code"] not in (None, item["product_id"])
            ):
                yield item | dict(code_name=self.matcher.name_of.get(key))

    @result
    def subtotal_mismatches(self):
        for doc_id, lines in group_rows_by(self.raw_lines, "doc_id").items():
            amounts = [
                [
                    evaluate_cell(line[column])
                    for column in ("quantity", "unit_price", "price")
                ]
                for line in lines
            ]
            differences = [
                abs(row[2] - row[0] * row[1]) for row in amounts if None not in row
            ]
            if mismatches := [
                difference for difference in differences if difference > 0.01
            ]:
                total_price = total(map(typed, lines), "price")
                yield dict(
                    doc_id=doc_id,
                    checked_lines=len(differences),
                    mismatch_lines=len(mismatches),
                    gap=sum(mismatches),
                    prices=total_price,
                )

    @result
    def repair_load_daily(self):
        events = [(doc_id, "doc") for doc_id in group_rows_by(self.raw_rows, "doc_id")]
        events += [(row["doc_id"], row["row_class"]) for row in self.triage_rows]
        events += [
            (row["doc_id"], "rejected")
            for row in self.standardize_header
            if row["reason"]
        ]
        upload_days = {
            doc_id: upload["received_at"].date()
            for doc_id, upload in self.upload_of.items()
        }
        event_counts = Counter(
            (upload_days.get(doc_id), event) for doc_id, event in events
        )
        for day in {day for day, _ in event_counts}:
            row_counts = {
                f"{event}_rows": event_counts[day, event]
                for event in ("valid", "misaligned", "missing", "rejected")
            }
            model_calls = sum(
                event_counts[day, event] for event in ("doc", "misaligned", "missing")
            )
            yield dict(
                row_counts,
                upload_day=day,
                doc_count=event_counts[day, "doc"],
                model_calls=model_calls,
            )

    @result
    def review_backlog(self):
        review_items = [
            item for item in self.apply_review_decisions if item["route"] == "review"
        ]
        for catalog_id, items in group_rows_by(review_items, "catalog_id").items():
            open_dates = [
                item["saved_at"].date() for item in items if item["state"] == "open"
            ]
            latency_hours = [
                (i["decided_at"] - i["saved_at"]).total_seconds() / 3600
                for i in items
                if i["state"] != "open"
            ]
            yield dict(
                catalog_id=catalog_id,
                open_items=len(open_dates),
                decided_items=len(latency_hours),
                oldest_open_day=min(open_dates, default=None),
                median_hours=(
                    statistics.median(latency_hours) if latency_hours else None
                ),
            )
