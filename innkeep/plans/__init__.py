"""The jobs: each a function ``(spark, data_dir) -> DataFrame``.

``job_registry()`` maps job names to functions for the command line
(``python -m innkeep``).  Jobs whose input must arrive in stages (a stream
drained date by date) are run from the streaming API instead.
"""

from __future__ import annotations


def job_registry() -> dict:
    from innkeep.plans import (arrival, catalog, commerce, loyalty, members, producer, records, revenue,
                               streams, trends)

    modules = (revenue, records, catalog, members, producer, trends, arrival, streams, commerce,
               loyalty,)
    jobs = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, JOB_FUNCTIONS.get(name, name))
    return jobs


# Job names whose function has another name (the job name is a column-level
# operator elsewhere in the library).
JOB_FUNCTIONS = {
    "decode_sales": "decode_sales_job",
    "encode_sales": "encode_sales_job",
    "tag_daypart": "tag_daypart_job",
    "tag_season": "tag_season_job",
    "tag_promotion": "tag_promotion_job",
    "adjust_volume": "adjust_volume_job",
    "synthesize_sales": "synthesize_sales_job",
    "topic_source": "topic_source_job",
    "topic_sink": "topic_sink_job",
}
