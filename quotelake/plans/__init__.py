"""End-to-end pipelines that run stages in order, with retries and resume support. Daily scheduling is external."""
