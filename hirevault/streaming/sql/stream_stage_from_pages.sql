-- However the pages arrive, the streamed stage equals the one built run by run.
${stage_from_pages}
