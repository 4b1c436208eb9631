"""The migration fed by delivery files as they arrive (Structured Streaming).

Every stream reads a folder of headed delimited delivery files, oldest first, and keeps its
progress (and any state) in a checkpoint folder, so a restart resumes where it stopped
without repeating or skipping a file. A delivery needs a new file name: the file source
tracks paths. Sinks are idempotent per micro-batch, so a batch replayed after a failure
changes nothing.
"""
