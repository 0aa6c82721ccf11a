"""Structured Streaming jobs over the purchase log and the prose corpus, plus the batch daily upsert.

Streams keep their progress in a checkpoint folder, so a stopped query resumes where it stopped.
Each micro-batch writes folders of its own, which a replayed batch overwrites; together with the
checkpoint this gives exactly-once results. What a batch needs from earlier ones it reads from
those folders, so no line is dropped for coming late and no state waits for a watermark.
"""
