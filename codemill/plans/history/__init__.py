"""Code change history across drops and loads, and point-in-time views."""
