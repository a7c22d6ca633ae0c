"""End-to-end jobs that read and write data: loads, store maintenance and exports."""
