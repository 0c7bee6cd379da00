"""The stages of the dashboard job, as DataFrame-to-DataFrame functions."""
