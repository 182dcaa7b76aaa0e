"""Exceptions raised by the jobs."""


class UnknownJobError(ValueError):
    """A task references a job that does not exist."""


class InputError(ValueError):
    """A job received the wrong number of inputs, or an input with the wrong kind, format or columns."""


class TreeCycleError(RuntimeError):
    """A cycle is reachable from a root, so tree traversal would never terminate."""


class CheckpointDirError(RuntimeError):
    """No shared checkpoint directory is configured for the cluster."""
