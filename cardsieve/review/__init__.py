"""Alert review: work queues, summaries, rule metrics, exports and samples."""
