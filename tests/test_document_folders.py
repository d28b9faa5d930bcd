"""Tests for scanning document folders with edge cases typical of shared drives. All documents are synthetic."""

import os

import pyarrow as pa

from orderloom.operators.intake import classify_uploads, convert_files_to_uploads
from orderloom.sources import documents
from orderloom.sources.documents import read_documents, scan_documents


def collect_file_contents(files_df, folder):
    return sorted(
        (row.path.removeprefix(f"file:{folder}/"), row.content)
        for row in files_df.collect()
    )


def test_reads_non_utf8_file_names_and_escapes_their_paths(spark, tmp_path):
    big5 = os.fsdecode("訂單".encode("big5"))
    escaped = r"\xadq\xb3\xe6"
    (tmp_path / big5).mkdir()
    for name, content in {
        f"{big5}/7.pdf": b"inner",
        f"{big5}.pdf": b"outer",
        f"{escaped}.pdf": b"lookalike",
    }.items():
        (tmp_path / name).write_bytes(content)
    files_df = scan_documents(spark, str(tmp_path))
    expected = [
        (f"{escaped}.pdf", b"lookalike"),
        (f"{escaped}.pdf", b"outer"),
        (f"{escaped}/7.pdf", b"inner"),
    ]
    assert collect_file_contents(files_df, tmp_path) == expected
    doc_ids = {row.doc_id for row in files_df.where("extension = 'pdf'").collect()}
    assert len(doc_ids) == 3 and 7 in doc_ids


def test_doc_id_falls_back_to_hash_of_non_numeric_file_name(spark, tmp_path):
    (tmp_path / "訂單.pdf").touch()
    assert scan_documents(spark, str(tmp_path)).selectExpr(
        "doc_id = xxhash64('訂單.pdf')"
    ).collect() == [(True,)]


def test_follows_symlinks_and_skips_cycles(spark, tmp_path):
    inbox = tmp_path / "inbox"
    external_dir = tmp_path / "elsewhere"
    for folder, link_target in [(inbox, external_dir), (external_dir, inbox)]:
        folder.mkdir()
        (folder / "order.pdf").write_bytes(folder.name.encode())
        (folder / "more").symlink_to(link_target)
    [linked_batch] = documents.iter_name_batches(str(inbox), "more/")
    assert linked_batch["name"].to_pylist() == ["more/order.pdf"]
    expected = [("more/order.pdf", b"elsewhere"), ("order.pdf", b"inbox")]
    assert collect_file_contents(scan_documents(spark, str(inbox)), inbox) == expected


def test_missing_file_is_reported_and_rejected(spark, tmp_path):
    (tmp_path / "1.pdf").write_bytes(b"%PDF")
    files_df = read_documents(
        spark.createDataFrame([("1.pdf",), ("2.pdf",), (None,)], "name string"),
        str(tmp_path),
    )
    assert sorted(
        files_df.selectExpr("doc_id", "size_bytes", "isnull(checksum)").collect()
    ) == [
        (1, 4, False),
        (2, None, True),
    ]
    uploads_df = classify_uploads(convert_files_to_uploads(files_df, catalog_id=7))
    assert sorted(uploads_df.select("doc_id", "reason").collect()) == [
        (1, None),
        (2, "bad_content_type"),
    ]


def test_named_pipes_and_broken_symlinks_have_null_content(spark, tmp_path):
    os.mkfifo(tmp_path / "pipe")
    (tmp_path / "broken.pdf").symlink_to(tmp_path / "nothing")
    (tmp_path / "itself").symlink_to(tmp_path / "itself")
    expected = [("broken.pdf", None), ("itself", None), ("pipe", None)]
    assert (
        collect_file_contents(scan_documents(spark, str(tmp_path)), tmp_path)
        == expected
    )


def test_file_contents_are_batched_by_byte_size(tmp_path):
    files = {
        str(i): bytes([i]) * size
        for i, size in enumerate([1] * 30 + [500, 60, 60, 60, 0])
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    batches = list(documents.iter_content_batches(str(tmp_path), files, size_bytes=100))
    assert list(map(len, batches)) == [31, 2, 2]
    actual = pa.Table.from_batches(batches).to_pydict()
    assert dict(zip(actual["name"], actual["content"])) == files
