"""Run a streaming service against Kafka.

    python -m innkeep.serve revenue --servers HOST:PORT --checkpoints DIR --jdbc-url URL [--every "1 minute"]
    python -m innkeep.serve relay --servers HOST:PORT --checkpoints DIR [--every "1 minute"]

With ``--every`` the service runs until it is stopped; without, it takes what is
new and ends.  Start it again with the same checkpoints to go on.  The database
password comes from the environment variable ``JDBC_PASSWORD``.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from innkeep.sources.topic import TOPIC_NAME, TopicSpec
from innkeep.streaming.revenue import GRAIN_TABLES, await_all
from innkeep.streaming.services import relay_messages, serve_revenue
from innkeep.streaming.sinks import JdbcTable


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="innkeep.serve", description="Run an innkeep streaming service.")
    parser.add_argument("service", choices=["revenue", "relay"])
    parser.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    parser.add_argument("--topic", default=TOPIC_NAME, help="topic of the bookings")
    parser.add_argument("--checkpoints", required=True, help="shared folder that keeps the progress")
    parser.add_argument("--every", help="time between batches; without it, the service ends when it is up to date")
    parser.add_argument("--jdbc-url", help="database of the revenue tables")
    parser.add_argument("--jdbc-user")
    args = parser.parse_args(argv)
    if args.service == "revenue" and not args.jdbc_url:
        parser.error("revenue needs --jdbc-url")
    spark = SparkSession.builder.appName(f"innkeep-{args.service}").getOrCreate()
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    source = TopicSpec.kafka(args.servers, args.topic)
    if args.service == "revenue":
        login = {"user": args.jdbc_user, "password": os.environ.get("JDBC_PASSWORD")}
        login = {key: value for key, value in login.items() if value}
        tables = {grain: JdbcTable(args.jdbc_url, name, login) for grain, name in GRAIN_TABLES.items()}
        queries = serve_revenue(spark, source, tables, args.checkpoints, trigger)
    else:
        queries = [relay_messages(spark, source, source, args.checkpoints, trigger)]
    if args.every:
        spark.streams.awaitAnyTermination()  # raises what ended a stream; the others end with this process
    else:
        await_all(queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
