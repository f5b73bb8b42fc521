from placelake.cli import main

main()
