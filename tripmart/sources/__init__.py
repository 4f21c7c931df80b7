"""Landing files, delivery log, raw trip table and zone seed."""
