"""Writers: raw tables with retry-safe micro-batch appends, topic-shaped record files, console."""
