"""The five analyses from raw text files to sorted result folders."""

from __future__ import annotations

import glob
import os
import uuid

from linetally.plans import files


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def read_folder(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8", newline="") as f:
            out += f.read().splitlines()
    return out


def test_all_five_file_to_file(spark, scratch):
    d = f"{scratch}/files-{uuid.uuid4().hex}"
    os.makedirs(d)
    # made-up input files for the test
    book = write(f"{d}/book.txt", "The cat, the CAT; the coat!\r\ndon't well-known café\n\ninternationalization\n")
    csv = write(f"{d}/movies.csv", "imdbID,title,year,runtime,genre,c5,rating,c7,country\n"
                                   '1,Alpha,1994,142 min,"Crime, Drama",x,9.3,x,USA\n'
                                   '2,"Beta, The",1994,100 min,Drama,x,8.0,x,"USA, UK"\n')
    dna = write(f"{d}/seq.txt", "ACGTA\nAAA\nC\n\nac\n")
    edges = write(f"{d}/edges.txt", "1 2 0.75\n1 3 0.5\n2 3 0.25\n3 3 1.0\n4 10 0.5 extra\n1 2 0.75\n5 6 0.125\nbad\n")

    files.numeronym_counts_from_text(spark, book, f"{d}/n", min_count=2)
    assert read_folder(f"{d}/n") == ["c1t\t2", "t1e\t3"]
    files.runtime_by_country_from_csv(spark, csv, f"{d}/r")
    assert read_folder(f"{d}/r") == ["UK\t100", "USA\t242"]
    files.year_genre_counts_from_csv(spark, csv, f"{d}/y")
    assert read_folder(f"{d}/y") == ["1994_Crime\t1", "1994_Drama\t1"]
    files.kmer_counts_from_text(spark, dna, f"{d}/k", ks=(4,))
    assert read_folder(f"{d}/k") == ["ACGT\t1", "CGTA\t1"]
    files.expected_degrees_from_text(spark, edges, f"{d}/t1", f"{d}/t2", quarantine=f"{d}/q")
    assert read_folder(f"{d}/t1") == ["1\t2.0", "2\t1.5", "3\t2.5", "4\t0.5", "10\t0.5"]
    assert read_folder(f"{d}/t2") == ["1\t2.0", "2\t1.5", "3\t2.5"]
    assert [tuple(r) for r in spark.read.parquet(f"{d}/q").collect()] == [("bad", "too_few_fields")]
