from mapslice.cli import main

main()
