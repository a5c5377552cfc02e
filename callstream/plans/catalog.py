"""All named jobs, for the command-line runner."""

from __future__ import annotations

from callstream.plans import (callers, counts, ingest, longest, merged, records, stations,
                              streams, talk_time, topic, words)

JOBS = {
    "ingest_calls_full": ingest.ingest_calls_full,
    "ingest_calls_short": ingest.ingest_calls_short,
    "ingest_station_first_lines": ingest.ingest_station_first_lines,
    "validate_station_lines": ingest.validate_station_lines,
    "csv_positional_table": ingest.csv_positional_table,
    "calls_table_from_stream": topic.calls_table_from_stream,
    "topic_to_console": topic.topic_to_console,
    "topic_quarantine": topic.topic_quarantine,
    "ingest_calls_station_first": topic.ingest_calls_station_first,
    "longest_call_from_topic": topic.longest_call_from_topic,
    "merge_call_feeds": merged.merge_call_feeds,
    "filter_success": records.filter_success,
    "udf_map_filter": records.udf_map_filter,
    "dedupe_calls": records.dedupe_calls,
    "station_logs_to_jdbc": records.station_logs_to_jdbc,
    "project_key_one": records.project_key_one,
    "calls_per_station": records.calls_per_station,
    "station_peak_load": stations.station_peak_load,
    "station_outages": stations.station_outages,
    "station_moves": stations.station_moves,
    "station_duration_percentiles": stations.station_duration_percentiles,
    "calls_in_two_places": callers.calls_in_two_places,
    "redial_chains": callers.redial_chains,
    "caller_sessions": callers.caller_sessions,
    "busiest_callers": callers.busiest_callers,
    "calling_circles": callers.calling_circles,
    "common_routes": callers.common_routes,
    "longest_call_per_station": longest.longest_call_per_station,
    "longest_call_per_station_on_time": streams.longest_call_on_time_stream,
    "longest_call_report": longest.longest_call_report,
    "longest_call_tumbling": longest.longest_call_tumbling,
    "longest_call_corrections": longest.longest_call_corrections,
    "late_call_pairs": longest.late_call_pairs,
    "late_calls_per_station": longest.late_calls_per_station,
    "longest_call_on_time_typed": longest.longest_call_on_time_typed,
    "watermark_progress": longest.watermark_progress,
    "station_window_stats": longest.station_window_stats,
    "udaf_window_reduce": longest.udaf_window_reduce,
    "talk_time_by_caller": talk_time.talk_time_by_caller,
    "talk_time_changelog": talk_time.talk_time_changelog,
    "talk_time_adds": talk_time.talk_time_adds,
    "success_duration_by_caller": talk_time.success_duration_by_caller,
    "outcome_count_tumbling_5s": counts.outcome_count_tumbling_5s,
    "outcome_count_tumbling_10s": counts.outcome_count_tumbling_10s,
    "outcome_count_sliding": counts.outcome_count_sliding,
    "outcome_count_sliding_event_time": streams.outcome_count_on_time_stream,
    "udaf_window_aggregate": counts.udaf_window_aggregate,
    "udtf_window_process": counts.udtf_window_process,
    "explode_words": words.explode_words,
    "word_count": words.word_count,
    "running_word_count": words.running_word_count,
    "udtf_flat_map": words.udtf_flat_map,
    "word_count_to_hash": streams.word_count_to_hash,
    "continuous_sql_talk_time": streams.continuous_sql_talk_time,
    "talk_time_upsert_store": streams.talk_time_upsert_store,
    "longest_call_per_station_stream": streams.longest_call_per_station_stream,
}

#: Jobs whose result is one text column, written as plain text lines.
TEXT_JOBS = {"longest_call_report": "report", "topic_to_console": "value"}
