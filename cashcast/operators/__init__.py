"""DataFrame-to-DataFrame operators. Every operator accepts ``keys`` (default ``["agent_id"]``)."""
