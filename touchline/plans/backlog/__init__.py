"""Form backlog and submission turnaround metrics."""
