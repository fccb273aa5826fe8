"""The corpus pipeline as a whole. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline


def test_a_stopped_run_goes_on_behind_its_last_finished_stage(spark, docs, tmp_path, monkeypatch):
    r = random.Random(1)
    prose = lambda n: " ".join("".join(r.choices("abcdefghijklmnop", k=r.randint(3, 8))) for _ in range(n))
    good = {i: prose(60) for i in range(40)}
    question, shared = prose(20), prose(9)
    rows = list(good.items()) + [(100, "too short"), (101, f"{good[3]} end"), (102, f"{prose(40)} {question}"), (103, None)]
    rows += [(104 + i, f"{prose(50)}\n{shared}") for i in range(2)]
    data, work = f"file://{tmp_path}/data", f"file://{tmp_path}/work"
    docs(rows).write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")

    ran, stages, broken = [], corpus_pipeline.STAGES, [True]

    def watched(name, stage):
        def call(*args):
            ran.append(name)
            if name == "benchmark decontamination" and broken:
                broken.clear()
                raise RuntimeError("the cluster went away")
            return stage(*args)

        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, data, work)
    names = [name for name, _ in stages]
    assert ran == names[:4]
    result = corpus_pipeline.run(spark, data, work)
    assert ran == names[:4] + names[3:]

    found = {x["doc_id"]: x for x in result.collect()}
    # Of the near copies 3 and 101 one stays; short, null and leaking documents go.
    assert found.keys() - {3, 101} == good.keys() - {3} | {104, 105} and len(found.keys() & {3, 101}) == 1
    assert shared in found[104]["text"] and shared not in found[105]["text"]
    assert all(x["n_tokens"] * 4 == len(x["ids"]) > 0 for x in found.values())

    # Columns of an earlier run are replaced.
    assert corpus_pipeline.tokens(spark, result, data).columns == result.columns
