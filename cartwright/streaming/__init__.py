"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Rows can arrive months late and must still be counted, so no watermark could safely evict state.
State is therefore kept in tables that commit once per micro-batch, not in executor state stores.
Each job processes the available files and stops. Rerunning it with the same `Lakehouse` resumes
from its checkpoint.
"""
