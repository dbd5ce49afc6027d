"""CLI subcommands. Each function's name and docstring become the command's name and help text."""

from __future__ import annotations

from argparse import Namespace

from tasklane.cli.deployment import Deployment
from tasklane.generation.completion import complete_prompts
from tasklane.plans import maintenance, publishing, runs
from tasklane.plans.inference import ResponseLog, print_first_completion
from tasklane.queries.index import QUERIES
from tasklane.reports import delivery, drift, history, table, traffic
from tasklane.schema import KEY
from tasklane.sources.dataset_folder import DatasetFolder
from tasklane.streaming.archive import start_archive
from tasklane.streaming.completions import CompletionTable
from tasklane.streaming.runner import await_termination
from tasklane.streaming.volume import HourlyVolume
from tasklane.streaming.watch import start_inspection, start_tail
from tasklane.workspace import Workspace

TOPIC_REPORTS = {
    "changes": history.daily_changes,
    "drift": drift.field_kinds,
    "gaps": delivery.missing_offsets,
    "growth": traffic.estimated_daily_tasks,
    "history": history.task_versions,
    "hot": traffic.flooding_tasks,
    "late": delivery.late_arrivals,
    "outcomes": traffic.message_fates,
    "rejects": traffic.daily_rejects,
    "sizes": traffic.size_quantiles,
}
QUARANTINE_TABLES = {
    "messages": Workspace.rejected_messages,
    "lines": Workspace.rejected_lines,
    "requests": Workspace.rejected_requests,
}


def load_dataset(site: Deployment, options: Namespace) -> None:
    """Load valid JSON lines into a new folder as typed records, by language and split."""
    folder = DatasetFolder(site.spark, options.into)
    publishing.load_lines(
        site.read(options.lines), folder, site.workspace.rejected_lines()
    )


def publish(site: Deployment, options: Namespace) -> None:
    """Publish one split of one language to the topic."""
    rejects = site.workspace.rejected_lines()
    publishing.publish_split(
        site.dataset, site.topic, rejects, options.language, options.split
    )


def publish_files(site: Deployment, options: Namespace) -> None:
    """Publish one split of a downloaded dataset for all or selected languages."""
    rejects = site.workspace.rejected_lines()
    publishing.publish_files(
        site.spark, options.files, site.topic, rejects, options.languages, options.split
    )


def publish_all(site: Deployment, options: Namespace) -> None:
    """Publish each language's latest release, or only the changes in that release."""
    job = (
        publishing.publish_changes
        if options.changes_only
        else publishing.publish_newest_releases
    )
    site.deliver(job(site.read(options.releases), site.topic, options.split))


def publish_strictly(site: Deployment, options: Namespace) -> None:
    """Publish each language's lines, stopping at that language's first invalid line."""
    lines = site.read(options.lines)
    site.deliver(
        publishing.publish_lines_until_invalid(lines, site.topic, options.split)
    )


def ingest(site: Deployment, options: Namespace) -> None:
    """Stream the topic into the keyed table."""
    site.ingestion.run(options.continuous)


def daily_run(site: Deployment, options: Namespace) -> None:
    """Publish, ingest new messages and exit. Use this job for scheduled runs."""
    rejects = site.workspace.rejected_lines()
    runs.run_daily(
        site.dataset, site.ingestion, rejects, options.language, options.split
    )


def resume(site: Deployment, options: Namespace) -> None:
    """Resume ingestion after a consumer crash, using only its logged offset ranges."""
    ranges = site.read(options.ranges)
    range_log = site.workspace.offset_ranges()
    runs.resume_ingestion(site.ingestion, options.consumer, ranges, range_log)


def backfill(site: Deployment, options: Namespace) -> None:
    """Replay historical runs through the workspace's file-backed topic into its keyed table."""
    scheduled_runs = site.read(options.runs)
    releases = site.read(options.releases)
    runs.backfill(scheduled_runs, releases, site.ingestion)


def repair(site: Deployment, options: Namespace) -> None:
    """Republish tasks that are missing or stale in the workspace table; delete withdrawn tasks."""
    releases = site.read(options.releases)
    site.deliver(
        maintenance.repair_from_releases(releases, site.ingestion, options.split)
    )


def inspect(site: Deployment, options: Namespace) -> None:
    """Preview parsed messages from the start of the topic, batch by batch."""
    checkpoint = Workspace.fresh(site.spark).checkpoint("inspect")
    await_termination(
        start_inspection(site.topic, checkpoint, continuous=options.continuous)
    )


def tail(site: Deployment, options: Namespace) -> None:
    """Preview new raw messages as they are published, until interrupted."""
    await_termination(
        start_tail(site.topic, Workspace.fresh(site.spark).checkpoint("tail"))
    )


def archive(site: Deployment, options: Namespace) -> None:
    """Append the topic's raw values to the workspace's JSON archive."""
    folder, checkpoint = site.stream_folders("archive")
    await_termination(
        start_archive(
            site.topic, folder, checkpoint, options.continuous, options.compression
        )
    )


def volume(site: Deployment, options: Namespace) -> None:
    """Update the topic's hourly traffic and reject metrics."""
    folder, checkpoint = site.stream_folders("volume")
    hourly_volume = HourlyVolume(site.spark, folder)
    await_termination(hourly_volume.start(site.topic, checkpoint, options.continuous))
    site.deliver(hourly_volume.read().orderBy("hour_start", ascending=False))


def report(site: Deployment, options: Namespace) -> None:
    """Run a report over all messages in the topic."""
    if options.name == "gaps" and not site.topic.has_consecutive_offsets:
        raise ValueError(
            "Only a broker's offsets can show lost messages. A topic in files skips offsets on "
            "purpose, and takes each write whole or not at all"
        )
    site.deliver(TOPIC_REPORTS[options.name](site.topic.read()))


def compact_topic(site: Deployment, options: Namespace) -> None:
    """Write a compacted copy of the topic, with one message per task, to another workspace."""
    compacted_topic = Workspace.at(site.spark, options.into).topic(options.topic)
    maintenance.write_compacted_topic(site.topic, compacted_topic)


def load(site: Deployment, options: Namespace) -> None:
    """Initialize the keyed table from a snapshot with one record per task."""
    maintenance.load_snapshot(site.read(options.records), site.table)


def upsert(site: Deployment, options: Namespace) -> None:
    """Upsert a table of direct insert requests into the keyed table."""
    rejects = site.workspace.rejected_requests()
    maintenance.upsert_requests(site.read(options.requests), site.table, rejects)


def quarantined(site: Deployment, options: Namespace) -> None:
    """Show quarantined messages, dataset lines or insert requests with their rejection reasons."""
    site.deliver(QUARANTINE_TABLES[options.kind](site.workspace).read())


def salvage(site: Deployment, options: Namespace) -> None:
    """Upsert records that were quarantined only for being array-wrapped or double-encoded."""
    maintenance.upsert_recovered(site.workspace.rejected_messages(), site.table)


def restore(site: Deployment, options: Namespace) -> None:
    """Restore the records as of a past timestamp into a new keyed table."""
    maintenance.restore_as_of(site.topic, options.as_of, site.table)


def compact(site: Deployment, options: Namespace) -> None:
    """Compact the workspace's keyed table and print the paths of unused segments."""
    keyed_table = site.workspace.table(options.table)
    keyed_table.create()
    keyed_table.compact(options.before)
    for segment in keyed_table.log.segments().retired:
        print(keyed_table.log.segment_path(segment))


def preview(site: Deployment, options: Namespace) -> None:
    """Print the keyed table's first records."""
    table.preview(site.table.read()).show(table.PREVIEW_ROWS)


def complete_first(site: Deployment, options: Namespace) -> None:
    """Complete the keyed table's first prompt and print the result."""
    print_first_completion(site.table.read(), site.model, site.settings)


def complete(site: Deployment, options: Namespace) -> None:
    """Complete all prompts in the keyed table."""
    prompts = site.table.read().select(KEY, "prompt")
    site.deliver(complete_prompts(prompts, site.model, site.settings))


def complete_pending(site: Deployment, options: Namespace) -> None:
    """Complete the prompts that have no entry in the workspace's response log yet."""
    response_log = ResponseLog(site.spark, site.workspace.path("responses"))
    tasks = site.table.read()
    site.deliver(
        response_log.complete_pending(
            tasks, site.model, site.settings, options.part_size
        )
    )


def complete_stream(site: Deployment, options: Namespace) -> None:
    """Complete the topic's prompts as they arrive, deduplicated by task and prompt."""
    folder, checkpoint = site.stream_folders("completions")
    completions = CompletionTable(site.spark, folder)
    await_termination(
        completions.start(
            site.topic, site.model, checkpoint, site.settings, options.continuous
        )
    )
    site.deliver(completions.read())


def query(site: Deployment, options: Namespace) -> None:
    """Run a named query over a folder of exported tables."""
    site.deliver(QUERIES[options.name](site.spark, options.data))
