"""Custom exceptions raised by the jobs."""


class LoadRejectedError(Exception):
    """The input failed validation for its target. The target is left unchanged."""


class SearchFailed(Exception):
    """A search request failed and the client stopped retrying. The message contains no credentials."""
